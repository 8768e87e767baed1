"""End-to-end resolution tests on a small dataset with known pairs, review cases and entities."""

from __future__ import annotations

from hashlib import sha256

import pytest

from onefold import TableStore, resolve, run_data_tests
from onefold.queries.runs import create_snapshot_run
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def store(spark, scenario):
    store = TableStore(spark)
    resolve(create_snapshot_run(spark, scenario), store)
    return store


def test_review_cases_include_reason(store):
    reasons = [
        "EIN conflict at 1.0000",
        "EIN conflict at 0.9700",
        "score 0.8080",
        "score 0.8035",
    ]
    assert_same_rows(store.read("review_cases").select("reason"), zip(reasons))


def test_all_data_tests_pass(store):
    results = run_data_tests(store.current())
    assert results.passed and len(results.failures) == 15
