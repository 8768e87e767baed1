"""Tests that stored clusters match a full refresh and incremental updates scan little data."""

from __future__ import annotations

from dataclasses import replace
from onefold.operators.slots import PAGE_ROWS, SLOT, Slots, with_slot


def test_slot_lookup_reads_only_matching_pages(spark, table_store):
    stored_df = table_store.replace("numbers", with_slot(spark.range(1_000_000), "id"))
    actual_df = Slots(spark.range(3), "id").of(stored_df).select("id")
    assert sorted(actual_df.collect()) == [(0,), (1,), (2,)]
    scan = actual_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 3 * PAGE_ROWS * len(
        stored_df.inputFiles()
    )


def test_slot_filter_is_pushed_down_to_every_scan_of_patched_table(
    spark, table_store, capsys
):
    with table_store.update() as draft:
        for batch_df in (spark.range(100), spark.range(90, 110)):
            draft.merge("numbers", with_slot(batch_df, "id"), [SLOT, "id"])
    Slots(spark.range(2), "id").of(table_store.read("numbers")).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("In(slot") == plan.count("ReadSchema") == 3


def test_only_replaced_folders_are_listed_as_unused(spark, table_store):
    table_store.replace("numbers", spark.range(1))
    replaced_folders = table_store.current().folders("numbers")
    assert table_store.unused_folders() == []
    table_store.replace("numbers", spark.range(2))
    assert table_store.unused_folders() == replaced_folders
