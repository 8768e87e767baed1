"""Assign documents to the initial regions of a Jaccard similarity join by prefix filtering.

Unrelated documents are all at distance 1 from each other and from any pivot, so pivots alone
cannot separate them. Instead, each shingle is labelled with the smallest id of a document that
contains it, its *seed*, and a document is assigned to the seed regions of its rarest shingles.
Under a global shingle order, the prefixes of two similar sets must overlap (Chaudhuri, Ganti and
Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning", 2006), so every matching pair
shares a region. The order affects only the region sizes, never the join result.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, floor, log

from onefold.functions.shipping import register_pickle_by_value
from onefold.graph.components import component_labels
from onefold.llm.arrays import (
    Batches,
    RaggedArray,
    coalesce_batches,
    groups,
    lookup_sorted,
    find_run_starts,
    mix64,
    slice_batches,
)
from onefold.llm.words import shingle_sets
from onefold.operators.joins import join_summary
from onefold.scratch import materialize_as_table

register_pickle_by_value(__name__)

# Shingles are counted in buckets of about BUCKET_SHINGLES, and are packed for the shuffle from
# batches of BATCH_TEXT_BYTES of text.
BUCKET_SHINGLES = 2_000_000
MIN_BUCKETS = 128
BATCH_TEXT_BYTES = 8 << 20
# A shingle that occurs in this many documents of one batch could skew its bucket. The most frequent
# of these are counted up front and looked up instead.
COMMON_DOC_FREQ = 8
MAX_COMMON_SHINGLES = 200_000
_COMMON_RANK_OFFSET = 1 << 48


def assign_seed_regions(
    texts: DataFrame, sizes: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return ``doc_id`` and ``seed`` for each region in which a document may have a match.

    ``sizes`` holds each text's ``n_shingles``.
    """
    total_shingles = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(MIN_BUCKETS, math.ceil(total_shingles / BUCKET_SHINGLES))
    common = _find_common_shingles(texts, width)
    shared_counts = (
        texts.mapInArrow(
            partial(
                _bucket_shingles,
                width=width,
                buckets=buckets,
                common=common["shingle"].to_numpy(),
            ),
            "bucket long, keys binary, doc_ids binary, runs binary",
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_count_shared_shingles, common=common),
            "doc_id long, holders long, seed long, shingles long",
        )
    )
    doc_freq_window = Window.partitionBy("doc_id").orderBy(
        desc("holders"), desc("seed")
    )
    assignments = materialize_as_table(
        shared_counts.groupBy("doc_id", "holders", "seed")
        .agg(F.sum("shingles").alias("shingles"))
        .withColumn("so_far", F.sum("shingles").over(doc_freq_window))
        .join(sizes, "doc_id")
        .where(f"100 * so_far >= {percent} * n_shingles")
        .select(
            "doc_id",
            "seed",
            floor(log(101 / percent, "n_shingles")).alias("size_class"),
        )
        .distinct()
    )
    # Length filter: the size classes of matching sets differ by at most one.
    candidate_classes = (
        assignments.selectExpr(
            "seed", "explode(sequence(size_class - 1, size_class + 1)) size_class"
        )
        .groupBy("seed", "size_class")
        .count()
        .where("count > 1")
    )
    assignments = join_summary(assignments, candidate_classes, ["seed", "size_class"])
    return _merge_overlapping_regions(
        materialize_as_table(assignments.select("doc_id", "seed"))
    )


def _merge_overlapping_regions(assignments: DataFrame) -> DataFrame:
    """Merge regions that share documents, unless that increases the number of candidate pairs.

    A cluster of near-duplicates gains seeds as it grows, and would otherwise be joined once per seed.
    """
    min_seeds = assignments.groupBy("doc_id").agg(expr("min(seed) AS record_a"))
    edges = assignments.join(min_seeds, "doc_id").selectExpr(
        "record_a", "seed AS record_b"
    )
    roots = component_labels(edges.where("record_a != record_b")).toDF("seed", "root")
    assignments = materialize_as_table(assignments.join(roots, "seed", "left"))
    region_sizes = assignments.where("root IS NOT NULL").groupBy("root", "seed").count()
    unmerged_cost = region_sizes.groupBy("root").agg(
        expr("sum(pow(count, 2)) AS apart")
    )
    merged_cost = assignments.groupBy("root").agg(
        expr("pow(count(DISTINCT doc_id), 2) AS together")
    )
    return (
        join_summary(
            assignments, unmerged_cost.join(merged_cost, "root"), "root", "left"
        )
        .selectExpr("doc_id", "if(together <= apart, root, seed) AS seed")
        .distinct()
    )


def _find_common_shingles(texts: DataFrame, width: int) -> pa.Table:
    return (
        texts.mapInArrow(
            partial(_count_local_shingles, width=width),
            "shingle long, holders long, seed long",
        )
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), F.min("seed").alias("seed"))
        .orderBy(desc("holders"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )


def _shingle_occurrences(
    texts: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    shingle_chunks = [
        shingle_sets(batch["text"], width) for batch in slice_batches([texts])
    ]
    sizes = np.concatenate([chunk.sizes for chunk in shingle_chunks])
    return np.concatenate([chunk.values for chunk in shingle_chunks]), texts[
        "doc_id"
    ].to_numpy().repeat(sizes)


def _count_local_shingles(batches: Batches, width: int) -> Batches:
    for texts in coalesce_batches(batches, BATCH_TEXT_BYTES):
        shingles, doc_ids = _shingle_occurrences(texts, width)
        unique_shingles, doc_freqs = np.unique(shingles, return_counts=True)
        is_common = doc_freqs >= COMMON_DOC_FREQ
        found, common_indices = lookup_sorted(unique_shingles[is_common], shingles)
        seeds = np.full(is_common.sum(), np.iinfo(np.int64).max)
        np.minimum.at(seeds, common_indices, doc_ids[found])
        yield pa.record_batch(
            {
                "shingle": unique_shingles[is_common],
                "holders": doc_freqs[is_common],
                "seed": seeds,
            }
        )


def _bucket_shingles(
    batches: Batches, width: int, buckets: int, common: np.ndarray
) -> Batches:
    """Pack shingles by bucket, truncated to 32 bits. Collisions only inflate document frequencies.

    Common shingles are stored as indices into ``common``, in negative buckets hashed by document.
    """
    for texts in coalesce_batches(batches, BATCH_TEXT_BYTES):
        shingles, doc_ids = _shingle_occurrences(texts, width)
        bucket_ids = (shingles >> 32) % buckets
        keys = shingles.astype(np.int32)
        is_common, common_indices = lookup_sorted(common, shingles)
        bucket_ids[is_common], keys[is_common] = (
            -1 - mix64(doc_ids[is_common]) % buckets,
            common_indices,
        )

        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(-buckets)), kind="stable"
        )
        bucket_ids = bucket_ids[order]
        keys = keys[order]
        doc_ids = doc_ids[order]
        bounds = np.append(find_run_starts(bucket_ids), len(bucket_ids))
        run_starts = find_run_starts(doc_ids, bounds)
        run_bounds = np.searchsorted(run_starts, bounds)
        yield pa.record_batch(
            {
                "bucket": bucket_ids[bounds[:-1]],
                "keys": RaggedArray(keys, bounds).pack(),
                "doc_ids": RaggedArray(doc_ids[run_starts], run_bounds).pack(),
                "runs": RaggedArray(
                    np.diff(run_starts, append=len(keys)).astype(np.int32), run_bounds
                ).pack(),
            }
        )


def _count_shared_shingles(batches: Batches, common: pa.Table) -> Batches:
    """Count each document's shared shingles by document frequency (``holders``) and seed."""
    for bucket in groups(batches, "bucket"):
        keys = RaggedArray.unpack(bucket["keys"], np.int32).values
        run_lengths = RaggedArray.unpack(bucket["runs"], np.int32).values
        doc_ids = RaggedArray.unpack(bucket["doc_ids"], np.int64).values.repeat(
            run_lengths
        )
        if bucket["bucket"][0].as_py() < 0:
            doc_freqs = common["holders"].to_numpy()[keys] + _COMMON_RANK_OFFSET
            seeds = common["seed"].to_numpy()[keys]
        else:
            doc_ids, doc_freqs, seeds = _count_doc_freqs(keys, doc_ids)
        occurrences = pa.table({"doc_id": doc_ids, "holders": doc_freqs, "seed": seeds})
        counts = occurrences.group_by(
            occurrences.column_names, use_threads=False
        ).aggregate([([], "count_all")])
        yield from counts.rename_columns({"count_all": "shingles"}).to_batches()


def _count_doc_freqs(keys: np.ndarray, doc_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    packed_keys = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    doc_freqs = np.diff(find_run_starts(packed_keys >> 32), append=len(keys))
    doc_ids = doc_ids[packed_keys[np.repeat(doc_freqs > 1, doc_freqs)] & 0xFFFFFFFF]
    doc_freqs = doc_freqs[doc_freqs > 1]
    seeds = np.minimum.reduceat(doc_ids, np.cumsum(doc_freqs) - doc_freqs)
    return doc_ids, doc_freqs.repeat(doc_freqs), seeds.repeat(doc_freqs)
