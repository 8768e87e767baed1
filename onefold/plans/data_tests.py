"""Data quality tests for the output tables of a completed resolution run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from onefold import vocabulary
from onefold.quality import checks
from onefold.session import run_concurrently, create_small_df
from onefold.sources.store import Release

KEY_COLUMNS = (
    ("normalize_records", "record_id"),
    ("review_cases", "case_id"),
    ("golden_records", "golden_key"),
)
NOT_NULL_COLUMNS = (*KEY_COLUMNS, ("crosswalk", "golden_key"))
ACCEPTED_VALUES = {
    ("candidate_pairs", "tier"): vocabulary.TIERS,
    ("match_evidence", "band"): vocabulary.BANDS,
    ("match_evidence", "ein_status"): vocabulary.EIN_STATUSES,
    ("review_cases", "status"): vocabulary.CASE_STATUSES,
    ("decision_ledger", "decision"): vocabulary.DECISIONS,
}


@dataclass(frozen=True)
class DataTestResults:
    """Failing rows (``offending_rows``) and their counts (``failures``), keyed by test name."""

    offending_rows: dict[str, DataFrame]
    failures: dict[str, int]

    @property
    def passed(self) -> bool:
        """Whether every test passed."""
        return not any(self.failures.values())

    def report(self) -> DataFrame:
        """Return a summary with one row per test."""
        spark = next(iter(self.offending_rows.values())).sparkSession
        rows = [(name, count, count == 0) for name, count in self.failures.items()]
        return create_small_df(
            spark, rows, "test_name string, failures bigint, passed boolean"
        )


def run_data_tests(release: Release) -> DataTestResults:
    """Run all data tests concurrently. Failing rows in one test do not stop the others."""
    read = release.read
    tests = {}
    for table, column in KEY_COLUMNS:
        tests[f"{table}.{column}.unique"] = checks.check_unique(read(table), [column])
    for table, column in NOT_NULL_COLUMNS:
        tests[f"{table}.{column}.not_null"] = checks.check_not_null(read(table), column)
    for (table, column), values in ACCEPTED_VALUES.items():
        invalid_rows = checks.check_accepted_values(read(table), column, values)
        tests[f"{table}.{column}.accepted"] = invalid_rows.groupBy(column).count()
    tests["no_conflict_auto_match"] = checks.check_no_conflict_auto_match(
        read("match_evidence")
    )
    tests["kept_separate"] = checks.check_kept_separate(
        read("decision_ledger"), read("cluster_records")
    )
    tests["one_active_mapping"] = checks.check_one_active_mapping(read("crosswalk"))
    counts = run_concurrently(*[df.count for df in tests.values()])
    return DataTestResults(tests, dict(zip(tests, counts)))
