"""Output tables for downstream consumers. They use resolved identities and perform no matching."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from onefold.operators.golden_keys import KEY_PREFIX, generate_keys
from onefold.operators.joins import split_by_bloom_filter
from onefold.operators.survivorship import GOLDEN_VALUES, select_golden_values
from onefold.rules import SourceRanks
from onefold.sources.schemas import RECORD_KEY

IS_ACTIVE = "active = 'Y'"
ENRICHED_VALUES = ("merchant_name", "tax_id", "address_1", "city", "state_code", "zip5")


def golden_records(
    members: DataFrame, ranks: SourceRanks, prefix: str = KEY_PREFIX
) -> DataFrame:
    """Return one row per cluster with its golden key and surviving values.

    Keys are sequential in cluster order, so a new cluster shifts the later ones. For stable keys,
    see :func:`onefold.operators.golden_keys.assign_stable_keys`.
    """
    keyed, _ = generate_keys(
        select_golden_values(members, ranks).drop("members"), prefix
    )
    return keyed.selectExpr("golden_key", "cluster_id", *GOLDEN_VALUES)


def crosswalk(golden: DataFrame, members: DataFrame, run_date: date) -> DataFrame:
    """Map every source record to its golden key, effective from ``run_date``."""
    keyed = members.join(golden.select("cluster_id", "golden_key"), "cluster_id")
    return _to_active_mappings(keyed, run_date)


def get_cluster_representatives(members: DataFrame) -> DataFrame:
    """Return each cluster's ``golden_key`` with the source system and key of its representative.

    The representative is the record whose ``record_id`` equals the ``cluster_id``.
    """
    representatives = members.where("record_id = cluster_id")
    # The id encodes the source system and key, so only the split position is shuffled with it.
    keyed, _ = generate_keys(
        representatives.selectExpr("cluster_id", "length(source_system) AS cut")
    )
    return keyed.selectExpr(
        "cluster_id",
        "golden_key",
        "left(cluster_id, cut) AS source_system",
        "substr(cluster_id, cut + 2) AS source_key",
    )


def build_crosswalk_from_representatives(
    representatives: DataFrame, members: DataFrame, run_date: date
) -> DataFrame:
    """Build the :func:`crosswalk` from the output of :func:`get_cluster_representatives`.

    Only non-representative members need a join.
    """
    other_members = members.where("record_id != cluster_id")
    referenced, _ = split_by_bloom_filter(
        representatives, "cluster_id", other_members.select("cluster_id")
    )
    return _to_active_mappings(representatives, run_date).union(
        crosswalk(referenced, other_members, run_date)
    )


def enrich_records(
    mappings: DataFrame,
    records: DataFrame,
    addresses: DataFrame,
    columns: Sequence[str] = ENRICHED_VALUES,
) -> DataFrame:
    """Enrich staged records with the golden key from their active crosswalk row.

    The default ``columns`` include the plaintext tax id; omit it when sharing more widely.
    """
    join_keys = list(RECORD_KEY)
    active_mappings = mappings.where(IS_ACTIVE).selectExpr(
        "golden_key AS merchant_golden_key", *join_keys
    )
    enriched = records.join(addresses, join_keys, "left").join(
        active_mappings, join_keys
    )
    return enriched.selectExpr("merchant_golden_key", *join_keys, *columns)


def entity_dimension(golden: DataFrame, run_ts: datetime) -> DataFrame:
    """Return the current state of every entity, without cluster ids."""
    dimension = golden.selectExpr("golden_key AS merchant_golden_key", *GOLDEN_VALUES)
    return dimension.withColumn("scd_effective_from", lit(run_ts))


def _to_active_mappings(keyed: DataFrame, run_date: date) -> DataFrame:
    return keyed.selectExpr(
        "golden_key",
        *RECORD_KEY,
        f"DATE '{run_date.isoformat()}' AS effective_from",
        "date(NULL) AS effective_to",
        "'Y' AS active",
    )
