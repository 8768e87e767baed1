"""Document and label preprocessing shared by all operators in this package."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, struct, to_json, xxhash64

from onefold.operators.joins import broadcast_if_small
from onefold.scratch import materialize_as_table
from onefold.session import apply_defaults


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``order_col`` value for each non-null key.

    Checks for duplicate keys first to avoid shuffling the text when keys are already unique.
    """
    valid_df = df.where(col(key).isNotNull())
    if valid_df.groupBy(key).count().where("count > 1").isEmpty():
        return valid_df
    sort_key = struct(order_col, to_json(struct("*")))
    return (
        valid_df.groupBy(key)
        .agg(max_by(struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document with its ``doc_id`` and non-null ``text``.

    Nearly every operator calls this first, so it also applies defaults for unset tuning configs.
    """
    apply_defaults(docs.sparkSession)
    return deduplicate_by_key(
        docs.selectExpr("bigint(doc_id) AS doc_id", "ifnull(string(text), '') AS text")
    )


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame for joining to texts, broadcasting it if small enough."""
    materialized = materialize_as_table(df)
    return broadcast_if_small(materialized, materialized.count())


def sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` texts with their ``label``.

    Labels other than 0 and 1 are ignored, as are documents with conflicting labels.
    """
    sampled_labels = (
        labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            expr("int(min(label)) AS label"), expr("min(label) = max(label) AS agreed")
        )
        .where("agreed")
        .join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        .select("doc_id", "label")
    )
    return texts.join(materialize_for_join(sampled_labels), "doc_id")
