"""Predefined queries that apply each corpus operator to a directory of Parquet tables.

Each query takes ``(spark, data_dir)``, reads its tables in full and returns a DataFrame.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from onefold.llm import warc
from onefold.llm.decontamination import flag_contamination
from onefold.llm.fitting import score_documents
from onefold.llm.jaccard_join import jaccard_join
from onefold.llm.mixing import Mix, mix_sources
from onefold.llm.quality import fit_quality
from onefold.llm.repeats import remove_repeats
from onefold.llm.search import build_index, search
from onefold.llm.secret_scan import BASE_RULES, scan_secrets
from onefold.llm.token_counts import count_tokens
from onefold.llm.toxicity import fit_toxicity
from onefold.scratch import new_scratch_path
from onefold.session import apply_defaults

# Holdout split: a third of the documents, whose labels are never used for training.
IS_HELD_OUT = "crc32(binary(string(doc_id))) % 3 = 1"
TOKEN_LIMIT = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read ``doc_id`` and ``column`` (as ``label``) from ``labels``, excluding the holdout split."""
    labels = read_table(spark, data_dir, "labels").where(f"NOT ({IS_HELD_OUT})")
    return labels.select("doc_id", col(column).alias("label"))


def build_standard_mix(docs: DataFrame) -> Mix:
    """Sample 1.5 times the corpus, with source weights cycling 3, 1, 2 and at most two epochs."""
    return mix_sources(docs, weights=(3, 1, 2), share=1.5, max_epochs=2)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, verbatim or with substituted values."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(item_ids)) AS n_items",
        "array_join(CAST(item_ids AS array<string>), ',') AS items",
        "coverage",
        "reparameterised",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source target and sampled word count in the standard mix."""
    mix = build_standard_mix(read_table(spark, data_dir, "documents"))
    return mix.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its prediction at 0.5."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_training_labels(spark, data_dir, "quality"))
    return _with_prediction(score_documents(docs, model), 0.5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at Jaccard >= 0.8 on five-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), shingle_words=5, min_percent=80
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing repeated substrings of at least 400 bytes."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its prediction at 0.7."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    return _with_prediction(score_documents(docs, model), 0.7)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches, using the full text of every 50th document as a query."""
    docs = read_table(spark, data_dir, "documents")
    queries = docs.where("doc_id % 50 = 0").selectExpr("doc_id AS query_id", "text")
    return search(build_index(docs), queries, k=10)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, with counts and a digest of the base rule matches."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC archives with payload deduplication, then read the records back."""
    pages = read_table(spark, data_dir, "pages")
    archives = warc.archive_pages(
        pages, output or new_scratch_path(spark, "warc"), datetime.now(UTC)
    )
    id_start = len(warc.PAGE_URN) + 1
    return warc.list_records(warc.read_archives(archives)).selectExpr(
        f"bigint(substring(record_id, {id_start})) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        f"bigint(substring(refers_to, {id_start})) AS refers_to",
        "intact",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document with the word-level vocabulary and flag those over the limit."""
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, vocab_path, ignores_spacing=True).selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
        "n_chunks",
    )


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {threshold}D) AS predicted",
    )
