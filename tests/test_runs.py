"""End-to-end tests for runs with governance rules, custom configuration or alternative sources."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest

from onefold import SchemaError
from onefold.queries.runs import create_snapshot_run
from onefold.sources.extracts import FEEDS
from tests.support import (
    assert_same_rows,
)

SOURCE_RANKS = {"LEDGER": 1, "CRM": 2, "ASSET": 3}
ADDRESS_COLUMNS = ("street_norm", "city_norm", "zip5")


def apply_survivorship_rules(members: list[dict]) -> tuple:
    """Return the top-priority source's name, latest address and first tax ID, skipping nulls."""

    def recency_key(row: dict) -> float:
        return -row["address_ts"].timestamp() if row["address_ts"] else float("inf")

    with_name = [row for row in members if row["name_norm"] is not None]
    name_row = min(
        with_name,
        key=lambda row: SOURCE_RANKS.get(row["source_system"], 999),
        default={},
    )
    with_address = [
        row for row in members if any(row[col] is not None for col in ADDRESS_COLUMNS)
    ]
    address_row = min(with_address, key=recency_key, default={})
    tax_id = next((row["ein_hash"] for row in members if row["ein_hash"]), None)
    return name_row.get("name_norm"), *map(address_row.get, ADDRESS_COLUMNS), tax_id


def carry_over_entity_keys(previous: dict, current: dict) -> dict[str, int]:
    cluster_ids = {
        row["record_id"]: cluster
        for cluster, members in current.items()
        for row in members
    }
    key_numbers = {}
    for number, members in enumerate(previous.values(), 1):
        if overlaps := Counter(
            cluster_ids[row["record_id"]]
            for row in members
            if row["record_id"] in cluster_ids
        ):
            key_numbers.setdefault(
                min(overlaps, key=lambda successor: (-overlaps[successor], successor)),
                number,
            )
    new_clusters = sorted(current.keys() - key_numbers.keys())
    return key_numbers | {
        cluster: number
        for number, cluster in enumerate(new_clusters, len(previous) + 1)
    }


def test_source_allows_column_mapping_and_missing_timestamps_only(spark, scenario):
    inputs = create_snapshot_run(spark, scenario).inputs
    source_df = (
        inputs["merchants"]
        .drop("last_modified_ts")
        .withColumnRenamed("tax_id", "E.I.N")
    )
    mapped_inputs = inputs.replacing(
        {"merchants": {"tax_id": "E.I.N"}}, merchants=source_df
    )
    assert_same_rows(mapped_inputs["merchants"], inputs["merchants"])
    with pytest.raises(SchemaError, match="no column tax_id"):
        inputs.replacing(merchants=source_df).open("merchants")
