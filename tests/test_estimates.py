"""Tests that approximate queries stay within their error bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from onefold.queries import quality, tuning
from onefold.queries.expected import prepend_ctes
from tests.support import data_folder, expected_rows, run_sql


@pytest.fixture(params=["messy", "shared"])
def folder(request, messy):
    return messy if request.param == "messy" else data_folder("sf0.01")


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_sql = """SELECT coalesce(source_system, 'ALL'), count(*), count(DISTINCT record_id),
                      count(DISTINCT ein_hash), count(DISTINCT name_norm)
               FROM merchant__comparable_rows GROUP BY ROLLUP (source_system)"""
    rows = [
        list(row.values())
        for row in run_sql(folder, prepend_ctes(exact_sql)).to_pylist()
    ]
    exact_counts = {system: counts for system, *counts in rows}
    actual = quality.approx_key_cardinality(spark, folder).collect()
    assert sorted(row.source_system for row in actual) == sorted(exact_counts)
    for scope, system, row_count, *estimates in actual:
        assert scope == ("TOTAL" if system == "ALL" else "SOURCE")
        assert row_count == exact_counts[system][0]
        assert estimates == pytest.approx(exact_counts[system][1:], rel=0.05, abs=2)


def test_reports_all_frequent_last_tokens_with_exact_counts(spark, folder):
    records = expected_rows(folder, "current_records")
    expected = set()
    for field in ("name_norm", "street_norm"):
        counts = Counter(row[field].split(" ")[-1] for row in records if row[field])
        total = counts.total()
        expected |= {
            (field, token, total, n) for token, n in counts.items() if 200 * n >= total
        }
    assert sorted(quality.approx_frequent_endings(spark, folder).collect()) == sorted(
        expected
    )


def test_zip_only_band_error_is_within_one_percent_of_total_pairs(spark, folder):
    def count_pairs_by_band(relation: str) -> Counter:
        query = f"SELECT band, count(*) FROM {relation} WHERE tier = 'T2' GROUP BY band"
        return Counter(
            dict(zip(*run_sql(folder, prepend_ctes(query)).to_pydict().values()))
        )

    zip_only_counts = count_pairs_by_band("zip_only__scored_pairs")
    current_counts = count_pairs_by_band("scored_pairs")
    actual = tuning.zip_only_band_estimate(spark, folder).collect()
    assert [row.band for row in actual] == ["AUTO_MATCH", "STEWARD_REVIEW", "NO_MATCH"]
    for band, total, current_count, estimate in actual:
        assert (total, current_count) == (zip_only_counts.total(), current_counts[band])
        assert current_count <= estimate and abs(
            estimate - zip_only_counts[band]
        ) <= math.ceil(total / 100)
