"""Load versioned rule tables into small immutable values.

Rules are maintained manually and do not grow with the data. Each loader reduces its table to the
few values that one version needs, so jobs can use them as literals and avoid joins.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from onefold.vocabulary import AUTO_MATCH, NO_MATCH, STEWARD_REVIEW

DEFAULT_VERSION = "v1"
MAX_RULE_ROWS = 10_000

WEIGHT_COLUMNS = {
    "name_norm": "w_name",
    "street_norm": "w_street",
    "zip5": "w_zip",
    "city_norm": "w_city",
}
THRESHOLD_COLUMNS = {AUTO_MATCH: "auto_min", STEWARD_REVIEW: "review_min"}

SourceRanks = Mapping[str, int]


class RuleError(ValueError):
    """Raised when rule configuration is missing or invalid."""


@dataclass(frozen=True)
class Weights:
    """Per-field weights for the fuzzy match score."""

    name: float
    street: float
    zip: float
    city: float


@dataclass(frozen=True)
class Thresholds:
    """Minimum scores for the auto-match and steward review bands."""

    auto_min: float
    review_min: float

    @property
    def exact_band(self) -> str:
        """The band assigned to exact matches, which always score 1."""
        if self.auto_min <= 1:
            return AUTO_MATCH
        return STEWARD_REVIEW if self.review_min <= 1 else NO_MATCH


@dataclass(frozen=True)
class MatchRules:
    """One complete version of the weights and thresholds."""

    version: str
    weights: Weights
    thresholds: Thresholds


def to_hundredths(weight: float) -> int:
    """Convert a weight to integer hundredths to keep score arithmetic exact."""
    scaled = round(weight * 100)
    if abs(scaled - weight * 100) > 1e-6:
        raise RuleError(f"weight {weight} has more than two decimals")
    return scaled


def collect_rules(table: DataFrame) -> list[Row]:
    """Collect a rule table to the driver, raising if it exceeds ``MAX_RULE_ROWS``."""
    rows = table.take(MAX_RULE_ROWS + 1)
    if len(rows) > MAX_RULE_ROWS:
        raise RuleError(
            f"a rule table with columns {table.columns} has over {MAX_RULE_ROWS} rows"
        )
    return rows


def summarize_rule_versions(
    weight_table: DataFrame, threshold_table: DataFrame
) -> DataFrame:
    """Return one row per version with its weights, thresholds and a ``complete`` flag."""
    settings = [*WEIGHT_COLUMNS.values(), *THRESHOLD_COLUMNS.values()]
    return (
        _weights_by_version(weight_table)
        .join(_thresholds_by_version(threshold_table), "version", "full")
        .withColumn(
            "complete", expr(" AND ".join(f"{name} IS NOT NULL" for name in settings))
        )
    )


def field_weights(weight_table: DataFrame, version: str = DEFAULT_VERSION) -> Weights:
    """Return the weights for ``version``, raising ``RuleError`` if any is missing."""
    return Weights(*_get_version_settings(_weights_by_version(weight_table), version))


def get_band_thresholds(
    threshold_table: DataFrame, version: str = DEFAULT_VERSION
) -> Thresholds:
    """Return the thresholds for ``version``, raising ``RuleError`` if any is missing."""
    return Thresholds(
        *_get_version_settings(_thresholds_by_version(threshold_table), version)
    )


def get_complete_versions(
    weight_table: DataFrame, threshold_table: DataFrame
) -> list[MatchRules]:
    """Return the versions that define every weight and threshold, sorted by name."""
    rows = collect_rules(
        summarize_rule_versions(weight_table, threshold_table).where("complete")
    )
    return [
        MatchRules(
            row.version,
            Weights(row.w_name, row.w_street, row.w_zip, row.w_city),
            Thresholds(row.auto_min, row.review_min),
        )
        for row in sorted(rows)
    ]


def get_all_source_priorities(
    priority_table: DataFrame,
) -> dict[tuple[str, str], SourceRanks]:
    """Return source system ranks by version and golden field. Duplicates use the minimum."""
    priorities = (
        priority_table.where("policy = 'PRIORITY' AND priority IS NOT NULL")
        .where("source_system IS NOT NULL")
        .coalesce(1)
        .groupBy("version", "field", "source_system")
        .agg(F.min("priority"))
    )
    ranks: dict[tuple[str, str], dict[str, int]] = {}
    for version, field, system, priority in collect_rules(priorities):
        ranks.setdefault((version, field), {})[system] = priority
    return ranks


def get_source_priorities(
    priority_table: DataFrame, version: str = DEFAULT_VERSION, field: str = "legal_name"
) -> SourceRanks:
    """Return source system ranks for one golden field. Lower values take precedence."""
    return get_all_source_priorities(priority_table).get((version, field), {})


def get_key_prefix(
    key_standard: DataFrame,
    version: str = DEFAULT_VERSION,
    entity_class: str = "MERCHANT",
) -> str:
    """Return the prefix for new golden keys, raising ``RuleError`` if none is configured."""
    predicate = (col("version") == version) & (col("entity_class") == entity_class)
    prefix = key_standard.where(predicate).coalesce(1).agg(F.min("prefix")).first()[0]
    if prefix is None:
        raise RuleError(
            f"no golden key prefix for {entity_class} in version {version!r}"
        )
    return prefix


def _weights_by_version(weight_table: DataFrame) -> DataFrame:
    return _pivot(weight_table, "field", "weight", WEIGHT_COLUMNS)


def _thresholds_by_version(threshold_table: DataFrame) -> DataFrame:
    return _pivot(threshold_table, "band", "min_score", THRESHOLD_COLUMNS)


def _pivot(
    df: DataFrame, pivot_col: str, value_col: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per version, taking the maximum of duplicate entries."""
    agg_exprs = [
        expr(
            f"CAST(max({value_col}) FILTER (WHERE {pivot_col} = '{key}') AS double) AS {alias}"
        )
        for key, alias in aliases.items()
    ]
    return df.coalesce(1).groupBy("version").agg(*agg_exprs)


def _get_version_settings(by_version: DataFrame, version: str) -> Row:
    settings = by_version.where(col("version") == version).drop("version")
    row = settings.first()
    missing = [name for name in settings.columns if row is None or row[name] is None]
    if missing:
        raise RuleError(
            f"rule version {version!r} has no value for {', '.join(missing)}"
        )
    return row
