"""Exact BM25 top-k search over a sharded inverted index.

Each task indexes the documents that it reads, so only document frequencies are shuffled, never text
or postings. Queries are sent to the shards in bounded-size blocks, together with corpus-wide
statistics, and :mod:`wand` searches each shard. Shards are searched in waves of increasing size, so
that later waves can prune with the score thresholds established by earlier ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    percentile_approx,
    pmod,
    row_number,
    size,
    xxhash64,
)

from onefold.functions.shipping import register_pickle_by_value
from onefold.llm.arrays import (
    Batches,
    RaggedArray,
    coalesce_batches,
    find_run_starts,
    mix64,
    slice_batches,
)
from onefold.llm.corpus import prepare_texts
from onefold.llm.wand import SCORE_UNIT, QueryBlock, TopK, search_shards
from onefold.llm.words import hash_words
from onefold.scratch import materialize_as_table, new_scratch_path

register_pickle_by_value(__name__)

# Bytes of text per shard. Small enough for shard-local document indices to fit in 16 bits.
SHARD_BYTES = 6 << 20
# Approximate number of terms per query block, including a fixed overhead for each query.
BLOCK_TERMS = 8_000_000
QUERY_OVERHEAD_TERMS = 500
# Each wave multiplies the searched fraction of the index by this factor.
WAVE_GROWTH = 4

_SHARD_SCHEMA = """lot long, n_docs long, n_words long, doc_ids binary, lengths binary,
            terms array<long>, list_sizes array<int>, docs binary, counts binary"""
# Each row is several megabytes, and by default Parquet would buffer at least a hundred of them.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(1 << 20),
}
_HIT_SCHEMA = "query_id long, rank int, doc_id long, score double"


@dataclass(frozen=True)
class SearchIndex:
    """Two persistable tables: ``shards``, and ``terms`` with document frequencies (``holders``)."""

    shards: DataFrame
    terms: DataFrame


def build_index(docs: DataFrame) -> SearchIndex:
    """Build an inverted index. Terms are 64-bit hashes of lower-cased runs of letters and numbers.

    A null or empty text counts as a document of length 0. Rows with a null id are ignored, and
    duplicate ids count once.
    """
    shards = materialize_as_table(
        prepare_texts(docs).mapInArrow(_build_index_shards, _SHARD_SCHEMA),
        **_SMALL_ROW_GROUP_OPTIONS,
    )
    terms = (
        shards.selectExpr("inline(arrays_zip(terms, list_sizes)) AS (term, holders)")
        .groupBy("term")
        .agg(F.sum("holders").alias("holders"))
    )
    return SearchIndex(shards, materialize_as_table(terms))


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``doc_id`` and ``score`` for each query's top ``k`` documents.

    ``queries`` has ``query_id`` and ``text``; each distinct query term counts once. Ties are broken
    by ascending ``doc_id``. Only documents matching at least one term are returned, so a null or
    empty query yields no rows. Queries with a null id are ignored, and duplicate ids count once.
    """
    prepared_queries = prepare_texts(queries.selectExpr("query_id AS doc_id", "text"))
    prepared_queries = materialize_as_table(
        prepared_queries.mapInArrow(
            _extract_query_terms, "query_id long, terms array<long>"
        )
    )
    total_cost = (
        prepared_queries.agg(F.sum(size("terms") + QUERY_OVERHEAD_TERMS)).first()[0]
        or 0
    )
    n_shards, n_docs, n_words = index.shards.selectExpr(
        "count(*)", "sum(n_docs)", "sum(n_words)"
    ).first()
    spark = queries.sparkSession
    if not total_cost or not n_words:
        return spark.createDataFrame([], _HIT_SCHEMA)

    hits_path = new_scratch_path(spark, "hits")
    n_blocks = math.ceil(total_cost / BLOCK_TERMS)
    bm25_params = {"n_docs": n_docs, "mean_length": n_words / n_docs, "k1": k1, "b": b}
    waves = _split_into_waves(index.shards, n_shards)
    for block_id in range(n_blocks):
        block_queries = prepared_queries.where(
            pmod(xxhash64("query_id"), lit(n_blocks)) == block_id
        )
        id_mapping, block = _build_query_block(block_queries, index.terms, bm25_params)
        _search_top_k(waves, block, k).join(broadcast(id_mapping), "query").select(
            "query_id", "rank", "doc_id", (col("units") * SCORE_UNIT).alias("score")
        ).write.parquet(hits_path, mode="append")
    return spark.read.schema(_HIT_SCHEMA).parquet(hits_path)


def _build_query_block(
    block_queries: DataFrame, terms: DataFrame, bm25_params: dict
) -> tuple[DataFrame, QueryBlock]:
    """Return a mapping from query index to ``query_id``, and the query block to send to tasks."""
    vocabulary = block_queries.select(explode("terms").alias("term")).distinct()
    term_stats = (
        vocabulary.join(terms, "term", "left").fillna(0).toArrow().sort_by("term")
    )
    query_table = block_queries.toArrow()
    term_lists = query_table["terms"].combine_chunks()
    query_indices = np.arange(len(query_table))
    term_indices = np.searchsorted(
        term_stats["term"].to_numpy(), term_lists.flatten().to_numpy()
    )
    term_query_indices = query_indices.astype(np.int32).repeat(
        term_lists.value_lengths().to_numpy()
    )
    block = QueryBlock(
        size=len(query_table),
        terms=term_stats["term"].to_numpy(),
        holders=term_stats["holders"].to_numpy(),
        askers=RaggedArray.from_owners(
            term_query_indices, term_indices, len(term_stats)
        ),
        **bm25_params,
    )
    id_mapping = pa.table({"query": query_indices, "query_id": query_table["query_id"]})
    return block_queries.sparkSession.createDataFrame(id_mapping), block


def _split_into_waves(shards: DataFrame, n_shards: int) -> list[DataFrame]:
    """Split the shards into waves of increasing size by their pseudo-random ``lot`` key."""
    quantiles = [
        WAVE_GROWTH**-power
        for power in range(int(math.log(n_shards, WAVE_GROWTH)), 0, -1)
    ]
    if not quantiles:
        return [shards]
    cutoffs = shards.agg(percentile_approx("lot", quantiles)).first()[0]
    sort_key = col("lot")
    middle_ranges = [
        (sort_key > low) & (sort_key <= high) for low, high in pairwise(cutoffs)
    ]
    return [
        shards.where(condition)
        for condition in (
            sort_key <= cutoffs[0],
            *middle_ranges,
            sort_key > cutoffs[-1],
        )
    ]


def _search_top_k(waves: list[DataFrame], queries: QueryBlock, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("units"), "doc_id")
    )
    top_hits = None
    for shards in waves:
        hits = shards.mapInArrow(
            partial(
                search_shards,
                queries=queries,
                k=k,
                floors=_top_k_thresholds(top_hits, queries.size, k),
            ),
            "query long, doc_id long, units long",
        )
        if top_hits is not None:
            hits = hits.unionByName(top_hits.drop("rank"))
        top_hits = materialize_as_table(
            hits.withColumn("rank", rank).where(col("rank") <= k)
        )
    return top_hits


def _top_k_thresholds(
    top_hits: DataFrame | None, queries: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    scores, doc_ids = TopK.no_floors(queries)
    if top_hits is not None:
        kth_hits = top_hits.where(col("rank") == k).toArrow()
        query_indices = kth_hits["query"].to_numpy()
        scores[query_indices], doc_ids[query_indices] = (
            kth_hits["units"].to_numpy(),
            kth_hits["doc_id"].to_numpy(),
        )
    return scores, doc_ids


def _extract_query_terms(batches: Batches) -> Batches:
    for queries in slice_batches(batches):
        terms, _ = hash_words(queries["text"]).tally()
        yield pa.record_batch({"query_id": queries["doc_id"], "terms": terms.lists()})


def _build_index_shards(batches: Batches) -> Batches:
    for texts in coalesce_batches(batches, SHARD_BYTES):
        term_counts = [
            hash_words(batch["text"]).tally() for batch in slice_batches([texts])
        ]
        sizes = np.concatenate([doc_terms.sizes for doc_terms, _ in term_counts])
        counts = RaggedArray.from_sizes(
            np.concatenate([counts for _, counts in term_counts]), sizes
        )
        terms = np.concatenate([doc_terms.values for doc_terms, _ in term_counts])
        lengths = counts.sums()
        doc_ids = texts["doc_id"].to_numpy()

        term_order = np.argsort(terms)
        list_starts = find_run_starts(terms[term_order])
        list_sizes = np.diff(list_starts, append=len(terms))
        doc_indices = counts.owners[term_order]
        term_freqs = counts.values[term_order]
        doc_order = _order_docs_by_similarity(
            doc_indices, term_freqs, list_sizes, lengths
        )
        doc_indices = np.argsort(doc_order)[doc_indices]
        posting_order = np.argsort(list_starts.repeat(list_sizes) << 16 | doc_indices)
        yield pa.record_batch(
            {
                "lot": mix64(doc_ids.min(keepdims=True)),
                "n_docs": [len(doc_ids)],
                "n_words": [lengths.sum()],
                "doc_ids": [doc_ids[doc_order].tobytes()],
                "lengths": [lengths[doc_order].tobytes()],
                "terms": pa.array(
                    [terms[term_order[list_starts]]], pa.list_(pa.int64())
                ),
                "list_sizes": pa.array(
                    [list_sizes.astype(np.int32)], pa.list_(pa.int32())
                ),
                "docs": [doc_indices[posting_order].astype(np.uint16).tobytes()],
                "counts": [term_freqs[posting_order].astype(np.int32).tobytes()],
            }
        )


def _order_docs_by_similarity(
    doc_indices: np.ndarray,
    term_freqs: np.ndarray,
    list_sizes: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Order documents by their most frequent term (a rough proxy for language), then by length.

    Grouping similar documents gives tighter block-max score bounds.
    """
    top_term_keys = np.zeros(len(lengths), np.int64)
    np.maximum.at(
        top_term_keys, doc_indices, term_freqs << 32 | list_sizes.repeat(list_sizes)
    )
    return np.lexsort([lengths, top_term_keys & 0xFFFFFFFF])
