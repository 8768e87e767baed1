"""Remove long repeated substrings from a corpus using a sharded suffix array.

Suffixes are partitioned by the anchor q-gram (minimizer) of their first bytes, and each shard is
sorted by bucket-pointer refinement (see :mod:`suffix_buckets`). Only text that may repeat is
shuffled: a segment with a unique anchor is never fetched, and identical segments are fetched once.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, lag, lit, pmod

from onefold.functions.shipping import register_pickle_by_value
from onefold.llm.arrays import Batches, RaggedArray, slice_batches
from onefold.llm.corpus import prepare_texts
from onefold.llm.suffix_buckets import cut_segments, sort_shards
from onefold.operators.frames import union_by_name
from onefold.operators.joins import BloomFilter, KeySet, fits_broadcast, join_summary
from onefold.scratch import materialize_as_table

register_pickle_by_value(__name__)

# Shards are sorted one at a time; this size keeps each sort within the CPU cache.
SHARD_BYTES = 1 << 16
# An anchor whose segments exceed this many bytes is skewed, and is repartitioned by longer anchors.
CROWDED_BYTES = 2 << 20
# Each repartitioning round shrinks the part of a window outside its anchor by this factor.
_PRUNING_FACTOR = 16


def find_repeated_spans(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` for each maximal run of repeated UTF-8 bytes.

    A byte is repeated if it lies in a substring of ``min_bytes`` that also occurs at another
    position, in the same document or another. Occurrences may overlap, but never cross documents.
    """
    return _compute_spans(_texts_as_bytes(docs), min_bytes).withColumnRenamed(
        "owner", "doc_id"
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from each document.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` and the remaining bytes as ``kept``.
    All occurrences are removed, including the first. A span may end inside a character, so ``kept``
    is binary. Null texts are treated as empty, and short texts are kept whole. Rows with a null id
    are ignored, and ids are deduplicated so that a document does not match its own duplicate row.
    """
    texts = _texts_as_bytes(docs)
    spans = materialize_as_table(_compute_spans(texts, min_bytes))
    spans_by_owner = spans.groupBy("owner").agg(
        expr("sort_array(collect_list(struct(start, end))) AS spans")
    )
    n_spans = spans.count()
    if fits_broadcast(n_spans):
        with_spans = texts.join(broadcast(spans_by_owner), "owner", "left")
    else:
        candidates, unmatched = _split_by_owner(texts, spans, n_spans)
        with_spans = union_by_name(
            candidates.join(spans_by_owner.hint("shuffle_hash"), "owner", "left"),
            unmatched,
        )
    return with_spans.withColumn("spans", expr("ifnull(spans, array())")).mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def _texts_as_bytes(docs: DataFrame) -> DataFrame:
    return prepare_texts(docs).selectExpr("doc_id AS owner", "binary(text) AS data")


def _compute_spans(texts: DataFrame, length: int) -> DataFrame:
    if length < 1:
        raise ValueError("min_bytes must be positive")
    intervals = _find_repeated_windows(
        texts, length, gram=math.ceil(length / 3)
    ).selectExpr("owner", "low AS start", f"high + {length - 1} AS end")
    owner_window = Window.partitionBy("owner").orderBy("start")
    return (
        intervals.withColumn("after_gap", col("start") > lag("end").over(owner_window))
        .withColumn("span", count_if("after_gap").over(owner_window))
        .groupBy("owner", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def _find_repeated_windows(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Return disjoint offset ranges ``low .. high`` of the repeated windows in each ``owner``."""
    owner_type = dict(texts.dtypes)["owner"]
    segments = materialize_as_table(
        texts.mapInArrow(
            partial(cut_segments, length=length, gram=gram),
            f"owner {owner_type}, start int, windows int, sites int, anchor long, form binary",
        )
    )
    repeated_anchors = (
        segments.groupBy("anchor").agg(expr("sum(sites) AS sites")).where("sites > 1")
    )
    segments = materialize_as_table(
        KeySet(repeated_anchors.select("anchor")).keep(segments, "anchor")
    )
    distinct_segments = materialize_as_table(
        segments.groupBy("anchor", "form", "windows", "sites")
        .agg(expr("count(*) AS copies"), expr("min(struct(owner, start)) AS first"))
        .select("*", "first.*")
        .drop("first")
    )
    full_matches = distinct_segments.where("copies > 1").selectExpr(
        "form", "0L AS low", "bigint(windows) AS high"
    )
    partial_matches = _find_duplicate_segment_windows(
        texts, distinct_segments, length, gram
    ).join(full_matches, "form", "left_anti")
    return join_summary(
        segments, full_matches.unionByName(partial_matches), "form"
    ).selectExpr("owner", "start + low AS low", "start + high AS high")


def _find_duplicate_segment_windows(
    texts: DataFrame, segments: DataFrame, length: int, gram: int
) -> DataFrame:
    """Find windows that occur more than once among the distinct segments, keyed by ``form``."""
    segments = segments.withColumn("size", col("windows") + (length - 1))
    anchors = materialize_as_table(
        segments.groupBy("anchor")
        .agg(expr("sum(sites) AS sites"), expr("sum(size) AS bytes"))
        .where("sites > 1")
        .selectExpr(
            "anchor", "bytes", f"{gram < length} AND bytes > {CROWDED_BYTES} AS crowded"
        )
    )
    total_bytes, has_skew = anchors.selectExpr(
        "ifnull(sum(bytes), 0)", "any(crowded)"
    ).first()
    candidates = segments.join(anchors, "anchor")
    duplicates = (
        _fetch_segments(texts, candidates.where("NOT crowded"))
        .withColumn("shard", pmod("anchor", lit(total_bytes // SHARD_BYTES + 1)))
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            partial(sort_shards, length=length), "form binary, low long, high long"
        )
    )
    if not has_skew:
        return duplicates
    skewed_segments = _fetch_segments(texts, candidates.where("crowded")).selectExpr(
        "form AS owner", "data"
    )
    longer_gram = length - (length - gram) // _PRUNING_FACTOR
    skewed_duplicates = _find_repeated_windows(
        materialize_as_table(skewed_segments), length, longer_gram
    )
    return duplicates.unionByName(skewed_duplicates.withColumnRenamed("owner", "form"))


def _fetch_segments(texts: DataFrame, segments: DataFrame) -> DataFrame:
    segments_by_owner = materialize_as_table(
        segments.groupBy("owner").agg(
            expr("collect_list(struct(anchor, form, start, size)) parts")
        )
    )
    candidates, _ = _split_by_owner(texts, segments_by_owner, segments_by_owner.count())
    return candidates.join(segments_by_owner, "owner").selectExpr(
        """inline(transform(parts, part -> struct(
               part.anchor, part.form, substring(data, part.start + 1, part.size) AS data)))"""
    )


def _split_by_owner(
    texts: DataFrame, rows: DataFrame, n_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split texts into those whose owner may be in ``rows`` and the rest, which need no shuffle."""
    return BloomFilter(rows.selectExpr("xxhash64(owner)"), n_rows).split(
        texts, "xxhash64(owner)"
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in slice_batches(batches, column="data"):
        texts, spans = RaggedArray.unpack(batch["data"]), batch["spans"]
        span_counts = spans.value_lengths().to_numpy()
        starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
        span_bounds = (
            np.stack([starts, ends], axis=1)
            + texts.bounds[:-1].repeat(span_counts)[:, None]
        )
        run_lengths = np.diff(span_bounds.ravel(), prepend=0, append=len(texts.values))
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        removed_sizes = RaggedArray.from_sizes(ends - starts, span_counts).sums()
        deduplicated = RaggedArray.from_sizes(
            texts.values[keep_mask], texts.sizes - removed_sizes
        )
        columns = [batch["owner"], texts.sizes, spans, deduplicated.pack()]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])
