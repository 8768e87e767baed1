"""Tests for secret scanning, checked against a full regex scan. All credentials are fake."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from onefold.llm import queries
from onefold.llm.secret_scan import DEFAULT_RULES, redact_secrets, scan_secrets
from onefold.llm.trigram_index import (
    build_trigram_index,
    find_candidates,
    build_trigram_query,
)
from tests.llm.texts import (
    ODD_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_docs_df,
    generate_text,
    load_shared_texts,
)
from tests.support import assert_same_rows

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
# Synthetic data: edge cases for the base rules, and one sample of each additional format.
EDGE_CASE_TEXTS = [
    '😀é PassWord\' : "hunter22" passwd=short API_KEY=abcdef apikey:abcde',
    "secret=token = abcdefgh",
    "toKen=abcdefgh ſecret=abcdefgh token\t=abcdefgh",
    f"AKIA{'Q' * 15} AKIA{'7' * 16} akia{'Q' * 16} AKIA{'1' * 30}",
    f"{'a' * 23} {'0f' * 12} token={'5' * 40}",
]
SECRETS_BY_FORMAT = {
    "private_key": f"-----BEGIN PRIVATE KEY-----\n{'Mx' * 32}\nZz==\n-----END PRIVATE KEY-----",
    "github": "ghp_" + "Z" * 36,
    "slack": "xoxb-" + "Z" * 12,
    "google": "AIza" + "Z" * 35,
    "stripe": "sk_live_" + "Z" * 20,
    "jwt": f"eyJ{'Z' * 9}.eyJ{'Z' * 9}.{'Z' * 9}",
    "bearer": "Bearer " + "Z" * 24,
    "url_login": "://someone:made-up@",
}


def brute_force_scan(doc_id: int, text: str | None) -> tuple:
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    counts = [sum(rule_index == i for _, rule_index, _ in spans) for i in range(3)]
    serialized_spans = ",".join(entry for *_, entry in sorted(spans))
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def holds(query, text: bytes) -> bool:
    if query is None or isinstance(query, bytes):
        return query is None or query in text
    return {"&": all, "|": any}[query[0]](
        holds(subquery, text) for subquery in query[1]
    )


REGEX_ATOMS = st.sampled_from(r"a B ab Cab é [ab] [^a] [a-c] . \d (?i:abc)".split())
REGEX_PATTERNS = st.recursive(
    REGEX_ATOMS,
    lambda children: st.one_of(
        st.lists(children, min_size=2, max_size=5).map("".join),
        st.lists(children, min_size=2, max_size=3).map(
            lambda branches: f"({'|'.join(branches)})"
        ),
        st.builds(
            "(?:{}){}".format,
            children,
            st.sampled_from(["?", "*", "+", "{2}", "{1,3}"]),
        ),
    ),
    max_leaves=10,
)


@settings(deadline=None, max_examples=200)
@given(REGEX_PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert holds(build_trigram_query(pattern), text.encode().lower())


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in DEFAULT_RULES if build_trigram_query(rule.pattern) is None
    ] == ["hex"]
    assert build_trigram_query("AKIA[A-Z]+") == ("&", (b"aki", b"kia"))
    assert build_trigram_query("ab[cd]") == ("|", (b"abc", b"abd"))
    assert build_trigram_query("abc|d") is None


def test_index_returns_only_documents_with_matching_trigrams(spark):
    texts = [
        f"{generate_text(n, 5)} {'AKIA' if n % 21 == 0 else 'aki'}" for n in range(200)
    ]
    index = build_trigram_index(documents(spark, texts).coalesce(1))
    candidates = collect_by_id(
        find_candidates(index, {"access": build_trigram_query("AKIA"), "none": b"zzz"})
    )
    assert candidates == {
        n: {"doc_id": n, "satisfies": ["access"]} for n in range(0, 200, 21)
    }


def test_base_rule_spans_match_full_scan(spark, tmp_path):
    texts = dict(
        enumerate([*load_shared_texts().values(), *EDGE_CASE_TEXTS], start=100)
    )
    docs_df = make_edge_case_docs_df(spark).unionByName(documents(spark, texts), True)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.secret_spans(spark, str(tmp_path)).drop("spans")
    assert_same_rows(
        result_df, [brute_force_scan(*doc) for doc in (ODD_TEXTS | texts).items()]
    )


def test_detects_full_span_of_each_additional_format(spark):
    rows_by_id = collect_by_id(
        scan_secrets(
            documents(spark, [f"é {text} x" for text in SECRETS_BY_FORMAT.values()])
        )
    )
    assert [rows_by_id[doc_id]["spans"] for doc_id in sorted(rows_by_id)] == [
        [{"kind": kind, "start": 2, "end": 2 + len(text)}]
        for kind, text in SECRETS_BY_FORMAT.items()
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [f"token={'5' * 40} é AKIA{'1' * 30}.", "clean", None, ""]
    rows_by_id = collect_by_id(redact_secrets(documents(spark, texts)))
    assert [rows_by_id[doc_id]["text"] for doc_id in range(4)] == [
        "[REDACTED] é [REDACTED].",
        *texts[1:],
    ]


def test_rejects_duplicate_rule_kinds(spark):
    with pytest.raises(ValueError, match="kind of its own"):
        scan_secrets(documents(spark, []), DEFAULT_RULES[:1] * 2)
