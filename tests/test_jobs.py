"""Tests that jobs can be rerun, stopped and resumed without losing or duplicating stored data."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

import pytest

from onefold import RuleError, resolve
from onefold.plans import cases, refresh, stored_evidence
from onefold.queries import changes, stewardship
from onefold.queries.runs import create_follow_up_run, create_snapshot_run
from tests.support import to_row_multiset


def test_run_id_with_path_traversal_is_rejected(table_store):
    with pytest.raises(ValueError, match="cannot name a folder"):
        refresh.get_run_store(table_store, "../elsewhere")


def test_run_with_incomplete_rules_fails_before_writing(spark, scenario, table_store):
    with pytest.raises(RuleError):
        resolve(
            replace(create_snapshot_run(spark, scenario), version="v4"),
            table_store,
            "nightly",
        )
    assert not refresh.get_run_store(table_store, "nightly").current().notes


def test_evidence_update_is_idempotent(spark, messy, table_store):
    initial_evidence = to_row_multiset(
        changes.incremental_evidence(spark, messy, table_store.root)
    )
    rerun = create_follow_up_run(create_snapshot_run(spark, messy))
    stored_evidence.update_evidence(
        table_store, replace(rerun, run_ts=rerun.run_ts + timedelta(1))
    )
    assert (
        to_row_multiset(table_store.read(stored_evidence.EVIDENCE_TABLE))
        == initial_evidence
    )


def test_merge_decisions_is_idempotent(spark, messy, table_store):
    initial_cases = to_row_multiset(
        stewardship.case_lifecycle(spark, messy, table_store.root)
    )
    rejected = to_row_multiset(table_store.read(cases.REJECTED_DECISIONS_TABLE))
    assert {row[-1] for row in rejected} == {"NO_CASE", "UNUSABLE"}
    with table_store.update() as draft:
        cases.merge_decisions(draft, create_snapshot_run(spark, messy).decisions)
    assert to_row_multiset(table_store.read(cases.CASES_TABLE)) == initial_cases
    assert to_row_multiset(table_store.read(cases.REJECTED_DECISIONS_TABLE)) == rejected
