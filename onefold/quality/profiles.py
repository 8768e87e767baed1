"""Profile source data for defects and hot keys that make matching less accurate or more costly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, hll_sketch_agg, hll_sketch_estimate

from onefold.functions.cleaning import PLACEHOLDER_TAX_IDS, TAX_ID_LENGTH, record_id
from onefold.operators import normalize
from onefold.operators.matching import first_word
from onefold.operators.staging import ZIP_WIDTH
from onefold.scratch import materialize

HOT_KEY_RECORDS = 10
FREQUENT_SHARE = 0.005
# HyperLogLog sketches with 2**14 buckets estimate distinct counts with about 1% error.
SKETCH_SIZE_BITS = 14


def profile_source_quality(rows: DataFrame) -> DataFrame:
    """Count current rows with missing or malformed match fields, per source system."""
    metric_conditions = {
        "blank_names": "ifnull(name_norm, '') = ''",
        "missing_ids": "ifnull(ein_digits, '') = ''",
        "placeholder_ids": f"ein_digits IN {PLACEHOLDER_TAX_IDS}",
        "valid_ids": "ein_valid",
        "malformed_ids": f"length(ein_digits) NOT IN (0, {TAX_ID_LENGTH})",
        "missing_streets": "ifnull(street_norm, '') = ''",
        "missing_zips": "zip IS NULL",
        "padded_zips": f"length(string(zip)) < {ZIP_WIDTH}",
        "cut_zips": f"length(string(zip)) > {ZIP_WIDTH}",
    }
    count_exprs = [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in metric_conditions.items()
    ]
    by_system = normalize.with_normalized_columns(rows).groupBy("source_system")
    return by_system.agg(expr("count(*) AS records"), *count_exprs)


def find_hot_match_keys(
    rows: DataFrame, min_records: int = HOT_KEY_RECORDS
) -> DataFrame:
    """Return tax IDs, blocking keys and addresses shared by many current rows, with pair counts.

    A tax ID with many distinct names is likely a dummy value that belongs in the placeholder list.
    """
    keys_expr = f"""stack(3,
        'tax_id', nullif(ein_digits, ''),
        'block', concat(zip5, '|', {first_word("name_norm")}),
        'address', concat(zip5, '|', street_norm)) AS (kind, key_value)"""
    return (
        normalize.with_normalized_columns(rows)
        .selectExpr(keys_expr, "name_norm")
        .where("key_value IS NOT NULL")
        .groupBy("kind", "key_value")
        .agg(
            expr("count(*) AS records"),
            expr("count(DISTINCT name_norm) AS distinct_names"),
        )
        .where(f"records >= {min_records}")
        .selectExpr("*", "records * (records - 1) div 2 AS pairs")
    )


def estimate_key_cardinality(records: DataFrame) -> DataFrame:
    """Estimate distinct record IDs, tax IDs and names in staged records, per source and overall.

    A single scan builds small HyperLogLog sketches per source, which are unioned for the total.
    """
    key_values = (
        records.withColumn("record_id", record_id())
        .transform(normalize.clean_names)
        .transform(normalize.split_legal_suffix)
        .transform(normalize.validate_identifier)
        .selectExpr(
            "source_system",
            "record_id AS record_ids",
            "if(ein_valid, ein_digits, NULL) AS tax_ids",
            # Sketches ignore empty strings, so append a character to count empty names too.
            "concat(name_norm, '.') AS names",
        )
    )
    key_columns = key_values.columns[1:]
    sketches = key_values.groupBy("source_system").agg(
        expr("count(*) AS row_count"),
        *[hll_sketch_agg(name, SKETCH_SIZE_BITS).alias(name) for name in key_columns],
    )
    total = sketches.selectExpr(
        "'TOTAL'",
        "'ALL'",
        "ifnull(sum(row_count), 0)",
        *[f"hll_union_agg({name})" for name in key_columns],
    )
    all_sketches = sketches.selectExpr("'SOURCE' AS scope", "*").union(total)
    return all_sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in key_columns}
    )


def find_frequent_suffixes(
    records: DataFrame, min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Return trailing tokens found in at least ``min_share`` of the names or of the streets.

    These reveal suffixes and abbreviations that normalization does not yet handle. Partial
    aggregation before the shuffle makes exact counts as cheap as an estimate.
    """
    unpivot_expr = (
        "stack(2, 'name_norm', name_norm, 'street_norm', street_norm) AS (field, value)"
    )
    suffix_counts = materialize(
        records.selectExpr(unpivot_expr)
        .where("value != ''")
        .groupBy("field", expr("substring_index(value, ' ', -1) AS ending"))
        .agg(expr("count(*) AS records"))
    )
    field_totals = suffix_counts.groupBy("field").agg(expr("sum(records) AS total"))
    return (
        suffix_counts.join(broadcast(field_totals), "field")
        .where(f"records >= {min_share} * total")
        .select("field", "ending", "total", "records")
    )
