"""Block-max WAND over one shard of an inverted index, vectorized across queries.

WAND scores a document only if the upper bounds of its terms' contributions reach the query's
current k-th best score. The block-max variant computes those bounds per block of postings (Ding
and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). Here the cursors of all
queries advance together, one block of documents at a time. Short posting lists are scored exactly,
and long ones are bounded by their block maxima. A document whose sum reaches the threshold is a
*pivot*; a query with no pivot skips the block in all its long lists. Thresholds are updated after
every block.

Contributions are integer multiples of :data:`SCORE_UNIT`, so their sums are exact in any order,
and neither pruning nor sharding can affect scores or tie-breaking.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from onefold.functions.shipping import register_pickle_by_value
from onefold.llm.arrays import (
    Batches,
    RaggedArray,
    lookup_sorted,
    concat_ranges,
    find_run_starts,
)

register_pickle_by_value(__name__)

SCORE_UNIT = 2.0**-30
BLOCK_DOCS = 64
# A posting list is long if its term matches at least this fraction of all query-document pairs.
LONG_LIST_FRACTION = 1 / 128
MAX_LONG_LISTS = 512
_NO_DOC = np.iinfo(np.int64).max


@dataclass(frozen=True)
class QueryBlock:
    """A batch of queries, indexed from 0, with the corpus-wide statistics needed to score them.

    ``terms`` is sorted ascending. For each term, ``holders`` is its document frequency and
    ``askers`` lists the queries that contain it.
    """

    size: int
    terms: np.ndarray
    holders: np.ndarray
    askers: RaggedArray
    n_docs: int
    mean_length: float
    k1: float
    b: float

    def contributions(
        self, term: np.ndarray, tf: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        """Compute the BM25 weight of each posting, rounded up to whole score units."""
        idf = np.log1p((self.n_docs - self.holders + 0.5) / (self.holders + 0.5))
        length_norm = self.k1 * (1 - self.b + self.b * length / self.mean_length)
        return np.ceil(idf[term] * tf * (self.k1 + 1) / (tf + length_norm) / SCORE_UNIT)


class TopK:
    """The running top-k documents per query, ordered by score descending, then id ascending.

    A document must also outrank the query's *floor*: a (score, id) lower bound that ``k`` other
    documents are known to reach.
    """

    def __init__(self, k: int, floor_scores: np.ndarray, floor_docs: np.ndarray):
        self.scores = np.repeat(floor_scores[:, None], k, axis=1)
        self.docs = np.repeat(floor_docs[:, None], k, axis=1)
        self._floor = floor_scores[:, None], floor_docs[:, None]

    @classmethod
    def no_floors(cls, queries: int) -> tuple[np.ndarray, np.ndarray]:
        """Return floors that admit any document matching at least one query term."""
        return np.full(queries, 0.5), np.full(queries, _NO_DOC)

    @property
    def thresholds(self) -> np.ndarray:
        """The minimum score needed to enter each query's top k."""
        return self.scores[:, -1]

    def offer(self, queries: np.ndarray, docs: np.ndarray, scores: np.ndarray) -> None:
        """Merge a query-by-document score matrix into the running top k."""
        row, column = np.nonzero(scores >= self.thresholds[queries, None])
        affected = queries[row[find_run_starts(row)]]
        k = self.scores.shape[1]
        query = np.append(affected.repeat(k), queries[row])
        score = np.append(self.scores[affected], scores[row, column])
        doc = np.append(self.docs[affected], docs[column])
        order = np.lexsort([doc, -score, query])
        top_indices = order[find_run_starts(query[order])[:, None] + np.arange(k)]
        self.scores[affected], self.docs[affected] = (
            score[top_indices],
            doc[top_indices],
        )

    def rows(self) -> pa.RecordBatch:
        """Return ``query``, ``doc_id`` and ``units`` for the documents that outrank the floors."""
        is_hit = (self.scores != self._floor[0]) | (self.docs != self._floor[1])
        columns = [
            np.nonzero(is_hit)[0],
            self.docs[is_hit],
            self.scores[is_hit].astype(np.int64),
        ]
        return pa.record_batch(columns, ["query", "doc_id", "units"])


class Searcher:
    """Runs a block of queries over successive shards, counting scored and skipped blocks."""

    def __init__(self, queries: QueryBlock, top_k: TopK):
        self.queries, self.best = queries, top_k
        self.scored_blocks = self.skipped_blocks = 0
        pair_fraction = (
            queries.holders / queries.n_docs * queries.askers.sizes / queries.size
        )
        long_terms = np.argsort(-pair_fraction)[:MAX_LONG_LISTS]
        long_terms = long_terms[pair_fraction[long_terms] >= LONG_LIST_FRACTION]
        self._long_list = np.full(len(pair_fraction), -1)
        self._long_list[long_terms] = np.arange(len(long_terms))
        term_queries = queries.askers.take(long_terms)
        self._asks = np.zeros((queries.size, len(long_terms)))
        self._asks[term_queries.values, term_queries.owners] = 1
        self._askers = queries.askers.pack()
        self._partial = np.empty((BLOCK_DOCS, queries.size))

    def search(self, shard: pa.RecordBatch) -> None:
        """Search one shard (a single index row) and update the top-k results."""
        doc_ids = _unpack_field(shard, "doc_ids", np.int64)
        term, doc, weight = self._postings(shard)
        block, slot = np.divmod(doc, BLOCK_DOCS)
        n_blocks = -(-len(doc_ids) // BLOCK_DOCS)
        long_list = self._long_list[term]
        long_postings = np.flatnonzero(long_list >= 0)
        short_postings = np.flatnonzero(long_list < 0)
        long_postings = RaggedArray.from_owners(
            long_postings, block[long_postings], n_blocks
        )
        short_postings = RaggedArray.from_owners(
            short_postings, doc[short_postings], len(doc_ids)
        )
        maxima = np.zeros((n_blocks, self._asks.shape[1]))
        np.maximum.at(
            maxima,
            (block[long_postings.values], long_list[long_postings.values]),
            weight[long_postings.values],
        )

        for block_idx, upper_bounds in enumerate(maxima @ self._asks.T):
            start = block_idx * BLOCK_DOCS
            block_postings = long_postings[block_idx]
            docs = doc_ids[start : start + BLOCK_DOCS]
            partial_scores = self._partial[: len(docs)]
            for row in range(len(docs)):
                doc_postings = short_postings[start + row]
                partial_scores[row] = self._accumulate(
                    term[doc_postings], weight[doc_postings]
                )
            active_queries = np.flatnonzero(
                partial_scores.max(axis=0) + upper_bounds >= self.best.thresholds
            )
            weights = np.zeros((self._asks.shape[1], len(docs)))
            weights[long_list[block_postings], slot[block_postings]] = weight[
                block_postings
            ]
            self.best.offer(
                active_queries,
                docs,
                partial_scores[:, active_queries].T
                + self._asks[active_queries] @ weights,
            )
            self.scored_blocks += len(active_queries)
            self.skipped_blocks += self.queries.size - len(active_queries)

    def _postings(
        self, shard: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the term, document and BM25 contribution of every posting for a query term."""
        is_queried, term = lookup_sorted(
            self.queries.terms, shard["terms"].flatten().to_numpy()
        )
        sizes = shard["list_sizes"].flatten().to_numpy().astype(np.int64)
        indices = concat_ranges(
            (np.cumsum(sizes) - sizes)[is_queried], sizes[is_queried]
        )
        term = term.repeat(sizes[is_queried])
        doc = _unpack_field(shard, "docs", np.uint16)[indices]
        tf = _unpack_field(shard, "counts", np.int32)[indices]
        length = _unpack_field(shard, "lengths", np.int64)[doc]
        return term, doc, self.queries.contributions(term, tf, length)

    def _accumulate(self, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Sum the given postings of one document into a partial score per query."""
        term_queries = RaggedArray.unpack(self._askers.take(term), np.int32)
        return np.bincount(
            term_queries.values, weight.repeat(term_queries.sizes), self.queries.size
        )


def search_shards(
    batches: Batches, queries: QueryBlock, k: int, floors: tuple[np.ndarray, np.ndarray]
) -> Batches:
    """Yield each query's top ``k`` documents above its floor, across one partition's shards."""
    searcher = None
    for batch in batches:
        searcher = searcher or Searcher(queries, TopK(k, *floors))
        for row in range(len(batch)):
            searcher.search(batch.slice(row, 1))
    if searcher:
        yield searcher.best.rows()


def _unpack_field(shard: pa.RecordBatch, name: str, dtype: type) -> np.ndarray:
    return RaggedArray.unpack(shard[name], dtype).values
