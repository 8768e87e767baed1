"""Publish resolution outputs to the session catalog, with one namespace per layer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from onefold.operators.staging import address_projection, record_projection
from onefold.session import run_concurrently, create_small_df
from onefold.sources.inputs import Inputs
from onefold.sources.store import Release, TableStore

VIEW_LAYER = "staging"
# Maps each staging view to its source table and projection function.
VIEWS = {
    "stage_merchants": ("merchants", record_projection),
    "stage_addresses": ("merchant_addresses", address_projection),
}
TABLE_LAYERS = {
    "mdm": (
        "normalize_records",
        "exact_pairs",
        "fuzzy_pairs",
        "candidate_pairs",
        "match_evidence",
        "review_cases",
        "decision_ledger",
        "cluster_records",
        "golden_records",
        "crosswalk",
    ),
    "gold_core": ("enrich_records", "entity_dimension"),
}


def publish_layers(store: TableStore, inputs: Inputs, prefix: str = "") -> None:
    """Publish the store's resolution outputs, replacing previously published versions.

    The staging views read ``inputs`` directly. Namespaces are named ``<prefix><layer>``.
    """
    spark = store.spark
    for layer in (VIEW_LAYER, *TABLE_LAYERS):
        location = _quote_literal(f"{store.root}/namespaces/{layer}")
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {prefix}{layer} LOCATION {location}")
    for name, (source, projection) in VIEWS.items():
        columns = projection(inputs.columns.get(source))
        query = f"SELECT {', '.join(columns)} FROM {inputs.sql_name(source)}"
        spark.sql(f"CREATE OR REPLACE VIEW {prefix}{VIEW_LAYER}.{name} AS {query}")
    release = store.current()
    for layer, names in TABLE_LAYERS.items():
        for name in names:
            publish_table(release, name, f"{prefix}{layer}.{name}")


def publish_table(release: Release, name: str, catalog_name: str) -> None:
    """Atomically point a catalog table at a stored table, which must be in a single directory."""
    spark, (location,) = release.spark, map(_quote_literal, release.folders(name))
    if spark.catalog.tableExists(catalog_name):
        spark.sql(f"ALTER TABLE {catalog_name} SET LOCATION {location}")
    else:
        schema = release.tables[name].schema
        data_source = "parquet OPTIONS (recursiveFileLookup true)"
        spark.sql(
            f"CREATE TABLE {catalog_name} ({schema}) USING {data_source} LOCATION {location}"
        )


def describe_published_relations(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return the type and row count of each published relation, queried through the catalog."""

    def describe_relation(layer: str, name: str) -> tuple:
        full_name = f"{prefix}{layer}.{name}"
        relation_type = (
            "view" if spark.catalog.getTable(full_name).tableType == "VIEW" else "table"
        )
        return name, layer, relation_type, spark.table(full_name).count()

    layers = {VIEW_LAYER: VIEWS, **TABLE_LAYERS}
    rows = run_concurrently(
        *[
            partial(describe_relation, layer, name)
            for layer, names in layers.items()
            for name in names
        ]
    )
    return create_small_df(
        spark, rows, "relation_name string, layer string, kind string, row_count bigint"
    )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
