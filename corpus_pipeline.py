"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory that also holds the
``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns,
whatever their names. Every stage ignores rows with a null ``doc_id``, deduplicates by id,
treats null text as empty, and returns an empty table for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from onefold.llm.decontamination import drop_contaminated
from onefold.llm.jaccard_join import drop_near_duplicates
from onefold.llm.quality import drop_low_quality, fit_quality
from onefold.llm.queries import read_table, build_standard_mix, read_training_labels
from onefold.llm.secret_scan import redact_secrets
from onefold.scratch import materialize_as_table
from onefold.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier and drop documents scoring below 0.5. Without labels, keep all."""
    return drop_low_quality(
        docs, fit_quality(docs, read_training_labels(spark, sf_dir, "quality"))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id per group. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, even with different numbers, names or units."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder, keeping every document."""
    return _with_recomputed_lengths(redact_secrets(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix: one row per document chunk, with its shard, position and offset."""
    return _with_recomputed_lengths(build_standard_mix(docs).texts())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", blank_out_secrets),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each intermediate result as Parquet."""
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    for stage in intermediate_stages:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "folder", help="holds documents, labels and benchmark as <table>.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the mix")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.folder).write.parquet(args.output)


def _with_recomputed_lengths(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))


if __name__ == "__main__":
    main()
