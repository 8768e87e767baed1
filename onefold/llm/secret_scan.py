"""Detect and redact credentials, using a trigram index to prefilter texts before regex matching."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, left, lit, struct

from onefold.functions.shipping import register_pickle_by_value
from onefold.llm.arrays import Batches, slice_batches
from onefold.llm.corpus import materialize_for_join, prepare_texts, deduplicate_by_key
from onefold.llm.trigram_index import (
    build_trigram_index,
    find_candidates,
    build_trigram_query,
)

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class SecretRule:
    """A regex whose leftmost, non-overlapping matches are secrets of one ``kind``.

    Character classes and case folding are ASCII-only. A match whose capture ``group`` is shorter
    than ``min_length`` characters is discarded, but still consumes its text.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def find(self, text: str) -> Iterator[dict]:
        """Yield the span of each full match."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield {"kind": self.kind, "start": match.start(), "end": match.end()}


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of other common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(\s+[A-Za-z0-9+/=]{16,})*+"
        r"(\s*[A-Za-z0-9+/=]*+\s*-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"\b(gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer +[\w.~+/-]{20,}=*"),
    SecretRule("url_login", r"://[^\s/:@]{1,64}:[^\s/@]{3,128}@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with the ``spans`` (``kind``, ``start``, ``end``) of its secrets.

    Offsets are in code points, with the end exclusive. Spans are sorted by start, then rule order.
    A rule runs only on texts that contain its required trigrams, or on all texts if it has none.
    ``index`` is an optional prebuilt trigram index of the same documents.

    A null or empty text has no spans. Rows with a null id are ignored, and duplicate ids count
    once.
    """
    unindexed_kinds = _unindexed_rule_kinds(rules)

    def scan_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            spans = pa.array(
                [
                    spans
                    for _, spans in _verify_candidates(batch, rules, unindexed_kinds)
                ],
                _SPANS_TYPE,
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    return _with_candidates(prepare_texts(docs), rules, index).mapInArrow(
        scan_batches,
        "doc_id long, spans array<struct<kind: string, start: long, end: long>>",
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each span of ``text`` found by :func:`scan_secrets` with ``placeholder``.

    Overlapping or adjacent spans are merged into one placeholder. Null texts and texts without
    secrets are returned unchanged.
    """
    unindexed_kinds = _unindexed_rule_kinds(rules)

    def redact_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            scan_results = _verify_candidates(batch, rules, unindexed_kinds)
            redacted_texts = [
                placeholder.join(_split_around_spans(text, spans))
                for text, spans in scan_results
            ]
            yield pa.record_batch({"row": batch["row"], "text": redacted_texts})

    # Pass the original row through as a struct, with its text emptied but nulls preserved.
    passthrough_row = struct("*").withField("text", left("text", lit(0))).alias("row")
    texts = deduplicate_by_key(docs).select(
        expr("bigint(doc_id) AS doc_id"),
        expr("ifnull(text, '') AS text"),
        passthrough_row,
    )
    return (
        _with_candidates(texts, rules, None)
        .mapInArrow(redact_batches, texts.select("row", "text").schema)
        .select(col("row").withField("text", concat("row.text", "text")).alias("row"))
        .select("row.*")
    )


def _with_candidates(
    texts: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Add a ``satisfies`` column listing the rule kinds whose trigram query matches each text."""
    if len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("each rule needs a kind of its own")
    if index is None:
        index = build_trigram_index(texts.select("doc_id", "text"))
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern))
    }
    return texts.join(
        materialize_for_join(find_candidates(index, queries)), "doc_id", "left"
    )


def _unindexed_rule_kinds(rules: Sequence[SecretRule]) -> set[str]:
    return {rule.kind for rule in rules if build_trigram_query(rule.pattern) is None}


def _verify_candidates(
    batch: pa.RecordBatch, rules: Sequence[SecretRule], unindexed_kinds: set[str]
) -> Iterator[tuple[str, list[dict]]]:
    for text, matched_kinds in zip(
        batch["text"].to_pylist(), batch["satisfies"].to_pylist()
    ):
        candidate_kinds = unindexed_kinds.union(matched_kinds or ())
        spans = [
            span
            for rule in rules
            if rule.kind in candidate_kinds
            for span in rule.find(text)
        ]
        yield text, sorted(spans, key=lambda span: span["start"])


def _split_around_spans(text: str, spans: Sequence[dict]) -> Iterator[str]:
    last_end = None
    for span in spans:
        if last_end is None or span["start"] > last_end:
            yield text[last_end : span["start"]]
        last_end = max(last_end or 0, span["end"])
    yield text[last_end:]
