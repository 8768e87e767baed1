"""Apply survivorship rules to select the values of each entity's golden record.

*Members* are current records with their ``cluster_id``. Every rule is an aggregate, so all rules
share one shuffle and very large clusters are partially aggregated map-side. Singleton members,
flagged ``is_alone``, need no aggregation and bypass the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    isnull,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from onefold.rules import RuleError, SourceRanks, collect_rules
from onefold.vocabulary import IS_SINGLETON_COLUMN

# Default rank for source systems with no configured priority.
UNRANKED = 999

GOLDEN_VALUES = ("legal_name", "street", "city", "zip5", "ein_hash")

_ADDRESS_LINE = """if(coalesce(street_norm, city_norm, zip5) IS NULL, NULL,
                      array_join(array(street_norm, city_norm, zip5), '|', ''))"""
# Maps each golden field to its value expression and last-updated timestamp column.
_POLICY_FIELDS = {
    "legal_name": ("name_norm", "record_ts"),
    "address": (_ADDRESS_LINE, "address_ts"),
    "ein_hash": ("ein_hash", "record_ts"),
}
_POLICIES = ("PRIORITY", "RECENCY", "VALID_FIRST")


class SurvivorshipPolicy(NamedTuple):
    """The survivorship policy for one golden field in one rule version."""

    version: str
    field: str
    policy: str
    null_handling: str | None


def source_rank(ranks: SourceRanks) -> Column:
    """Return the rank of a member's source system. Lower ranks take priority."""
    if not ranks:
        return lit(UNRANKED)
    rank_map = map_from_arrays(lit(list(ranks)), lit(list(ranks.values())))
    return coalesce(try_element_at(rank_map, "source_system"), lit(UNRANKED))


def survive_by_priority(value: Column | str, rank: Column) -> Column:
    """Select the best-ranked member's value, even if null. Ties go to the smallest record ID."""
    return min_by(value, struct(rank, "record_id"))


def survive_by_order(columns: Sequence[str], order_by: Column | str) -> Column:
    """Select a struct of ``columns`` from the member with the greatest ``order_by`` value."""
    return max_by(struct(*columns), order_by)


def survive_valid_first(value: Column | str, rank: Column) -> Column:
    """Like :func:`survive_by_priority`, but prefer non-null values regardless of rank."""
    return min_by(value, struct(isnull(value), rank, "record_id"))


def select_golden_values(members: DataFrame, ranks: SourceRanks) -> DataFrame:
    """Return one row per cluster with its ``members`` count and :data:`GOLDEN_VALUES`.

    All address components come from the member with the greatest record ID, so the address is
    always internally consistent.
    """
    rank = source_rank(ranks)
    non_singletons, singletons = _split_off_singletons(members)
    singleton_values = singletons.selectExpr(
        "cluster_id", "1L", "name_norm", "street_norm", "city_norm", "zip5", "ein_hash"
    )
    aggregated = non_singletons.groupBy("cluster_id").agg(
        expr("count(*) AS members"),
        survive_by_priority("name_norm", rank).alias("legal_name"),
        survive_by_order(["street_norm", "city_norm", "zip5"], "record_id").alias(
            "address"
        ),
        survive_valid_first("ein_hash", rank).alias("ein_hash"),
    )
    return aggregated.selectExpr(
        "cluster_id",
        "members",
        "legal_name",
        "address.street_norm AS street",
        "address.city_norm AS city",
        "address.zip5",
        "ein_hash",
    ).union(singleton_values)


def load_survivorship_policies(policy_table: DataFrame) -> list[SurvivorshipPolicy]:
    """Load the distinct policies of all versions, ignoring unsupported fields and methods."""
    is_supported = f"field IN {tuple(_POLICY_FIELDS)} AND policy IN {_POLICIES}"
    policies = (
        policy_table.where(is_supported)
        .select(*SurvivorshipPolicy._fields)
        .coalesce(1)
        .distinct()
    )
    return [SurvivorshipPolicy(*row) for row in collect_rules(policies)]


def get_active_policies(
    policy_table: DataFrame, version: str
) -> list[SurvivorshipPolicy]:
    """Return one policy per field for ``version``, raising ``RuleError`` if a field has none.

    If a field has several, the first by policy name is used, with ties going to SKIP_NULLS.
    """
    policies = [
        policy
        for policy in load_survivorship_policies(policy_table)
        if policy.version == version
    ]
    policies.sort(
        key=lambda entry: (entry.policy, entry.null_handling != "SKIP_NULLS"),
        reverse=True,
    )
    policy_by_field = {policy.field: policy for policy in policies}
    if missing := [field for field in _POLICY_FIELDS if field not in policy_by_field]:
        raise RuleError(
            f"rule version {version!r} has no policy for {', '.join(missing)}"
        )
    return list(policy_by_field.values())


def select_values_by_policy(
    members: DataFrame,
    policies: Sequence[SurvivorshipPolicy],
    ranks: Mapping[tuple[str, str], SourceRanks],
) -> DataFrame:
    """Select each cluster's :data:`GOLDEN_VALUES` using policies from :func:`get_active_policies`."""

    def build_field_columns(selector: Callable[..., Column]) -> list[Column]:
        return [
            selector(policy, ranks.get(policy[:2], {}), with_parts=True).alias(
                policy.field
            )
            for policy in policies
        ]

    non_singletons, singletons = _split_off_singletons(members)
    aggregated = non_singletons.groupBy("cluster_id").agg(
        *build_field_columns(_select_winner)
    )
    return aggregated.union(
        singletons.select("cluster_id", *build_field_columns(_candidate_struct))
    ).selectExpr(
        "cluster_id",
        "legal_name.value AS legal_name",
        "address.street_norm AS street",
        "address.city_norm AS city",
        "address.zip5",
        "ein_hash.value AS ein_hash",
    )


def get_policy_winners(
    members: DataFrame,
    policies: Sequence[SurvivorshipPolicy],
    ranks: Mapping[tuple[str, str], SourceRanks],
) -> DataFrame:
    """Return one row per cluster and policy, with the winning value and its source record."""
    fields_ddl = ", ".join(
        f"{name} string" for name in (*SurvivorshipPolicy._fields, *_WINNER_COLUMNS)
    )

    def build_outcomes(
        selector: Callable[[SurvivorshipPolicy, SourceRanks], Column],
    ) -> Column:
        structs = [
            _policy_result_struct(policy, selector(policy, ranks.get(policy[:2], {})))
            for policy in policies
        ]
        return array(*structs).cast(f"array<struct<{fields_ddl}>>").alias("outcomes")

    non_singletons, singletons = _split_off_singletons(members)
    aggregated = non_singletons.groupBy("cluster_id").agg(
        build_outcomes(_select_winner)
    )
    singleton_outcomes = singletons.select(
        "cluster_id", build_outcomes(_candidate_struct)
    )
    return aggregated.union(singleton_outcomes).selectExpr(
        "cluster_id", "inline(outcomes)"
    )


_WINNER_COLUMNS = ("golden_value", "source_record")


def _split_off_singletons(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_singleton = (
        IS_SINGLETON_COLUMN if IS_SINGLETON_COLUMN in members.columns else "false"
    )
    return members.where(f"NOT {is_singleton}"), members.where(is_singleton)


def _policy_result_struct(policy: SurvivorshipPolicy, winner: Column) -> Column:
    settings = [lit(setting).cast("string") for setting in policy]
    return struct(
        *settings, winner["value"].alias("value"), winner["record_id"].alias("id")
    )


def _select_winner(
    policy: SurvivorshipPolicy, ranks: SourceRanks, with_parts: bool = False
) -> Column:
    """Select the winner's ``record_id`` and ``value``, plus address components if ``with_parts``."""
    return F.min(_candidate_struct(policy, ranks, with_parts))


def _candidate_struct(
    policy: SurvivorshipPolicy, ranks: SourceRanks, with_parts: bool = False
) -> Column:
    value_sql, timestamp_column = _POLICY_FIELDS[policy.field]
    if policy.policy == "RECENCY":
        sort_keys = [isnull(timestamp_column), -unix_micros(timestamp_column)]
    elif policy.policy == "VALID_FIRST":
        sort_keys = [expr(f"{value_sql} IS NULL"), source_rank(ranks)]
    else:
        sort_keys = [source_rank(ranks)]
    address_columns = (
        ("street_norm", "city_norm", "zip5")
        if with_parts and policy.field == "address"
        else ()
    )
    candidate = struct(
        *sort_keys, "record_id", expr(f"{value_sql} AS value"), *address_columns
    )
    if policy.null_handling == "SKIP_NULLS":
        candidate = when(expr(f"{value_sql} IS NOT NULL"), candidate)
    return candidate
