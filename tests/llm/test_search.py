"""Tests for BM25 search, checked against brute-force scoring of every document."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from onefold.llm import queries, search, wand
from tests.llm.texts import (
    ODD_TEXTS,
    documents,
    make_edge_case_docs_df,
    generate_text,
    load_shared_texts,
)
from tests.support import data_folder

TERM_PATTERN = re.compile(r"[0-9]+(?:[.,][0-9]+)*|[^\x00-@\[-`{-\xbf -⯿　-〿]+")


def terms(text: str | None) -> Counter:
    return Counter(term.lower() for term in TERM_PATTERN.findall(text or ""))


def brute_force_search(texts: dict, query_texts: dict, k: int) -> dict:
    doc_terms = {doc_id: terms(text) for doc_id, text in texts.items()}
    mean_length = sum(term_freqs.total() for term_freqs in doc_terms.values()) / len(
        doc_terms
    )
    doc_freqs = Counter(
        term for term_freqs in doc_terms.values() for term in term_freqs
    )
    weights = defaultdict(dict)
    for doc_id, term_freqs in doc_terms.items():
        length_norm = 1.2 * (0.25 + 0.75 * term_freqs.total() / mean_length)
        for term, tf in term_freqs.items():
            idf = math.log(
                1 + (len(doc_terms) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            weights[term][doc_id] = idf * tf * 2.2 / (tf + length_norm)
    hits = {}
    for query_id, text in query_texts.items():
        scores = Counter()
        for term in terms(text):
            scores.update(weights[term])
        top_k = sorted(scores.items(), key=lambda hit: (-round(hit[1], 9), hit[0]))[:k]
        hits |= {
            (query_id, rank): pytest.approx(hit, abs=1e-5)
            for rank, hit in enumerate(top_k, 1)
        }
    return hits


def collect_hits(hits_df) -> dict:
    return {
        (row.query_id, row.rank): (row.doc_id, row.score) for row in hits_df.collect()
    }


def make_queries_df(spark, query_texts):
    return documents(spark, query_texts).withColumnRenamed("doc_id", "query_id")


def test_full_document_queries_match_brute_force(spark):
    texts = load_shared_texts()
    query_texts = {doc_id: text for doc_id, text in texts.items() if doc_id % 50 == 0}
    hits_df = queries.similar_documents(spark, data_folder("sf0.01"))
    assert collect_hits(hits_df) == brute_force_search(texts, query_texts, 10)


def test_sharding_and_batching_preserve_hits_and_tie_breaking(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_BYTES", 4_000)
    monkeypatch.setattr(search, "BLOCK_TERMS", 10_000)
    monkeypatch.setattr(wand, "BLOCK_DOCS", 4)
    texts = {
        doc_id: generate_text(doc_id % 500 if doc_id % 3 else 0, 30)
        for doc_id in range(900, 0, -1)
    }
    query_texts = {n: generate_text(n, 1 + n) for n in range(30)} | {99: texts[3]}
    index = search.build_index(documents(spark, texts).repartition(4))
    assert index.shards.count() > search.WAVE_GROWTH**2
    hits_df = search.search(index, make_queries_df(spark, query_texts), k=5)
    assert collect_hits(hits_df) == brute_force_search(texts, query_texts, 5)


def test_short_queries_skip_most_blocks(spark):
    index = search.build_index(
        documents(spark, [generate_text(n, 20 + n % 90) for n in range(6000)])
    )
    queries_df = documents(spark, [generate_text(n, 4) for n in range(50)])
    queries_df = queries_df.mapInArrow(
        search._extract_query_terms, "query_id long, terms array<long>"
    )
    bm25_params = {"n_docs": 6000, "mean_length": 65, "k1": 1.2, "b": 0.75}
    _, query_block = search._build_query_block(queries_df, index.terms, bm25_params)
    searcher = wand.Searcher(
        query_block, wand.TopK(3, *wand.TopK.no_floors(query_block.size))
    )
    for shard in index.shards.toArrow().to_batches(max_chunksize=1):
        searcher.search(shard)
    assert searcher.skipped_blocks > searcher.scored_blocks


def test_handles_edge_case_documents_and_queries(spark):
    docs_df = make_edge_case_docs_df(spark)
    hits_df = search.search(
        search.build_index(docs_df), docs_df.withColumnRenamed("doc_id", "query_id")
    )
    assert collect_hits(hits_df) == brute_force_search(ODD_TEXTS, ODD_TEXTS, 10)


@pytest.mark.parametrize(
    "texts, asked", [([], ["a"]), ([""], ["a"]), (["a"], []), (["a"], ["b"])]
)
def test_empty_input_or_unmatched_query_returns_no_hits(spark, texts, asked):
    index = search.build_index(documents(spark, texts))
    assert search.search(index, make_queries_df(spark, asked)).count() == 0
