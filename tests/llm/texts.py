"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from onefold.session import create_small_df
from tests.support import data_folder

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé wö ça".split()
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "count row size score spans shard piece label id key data root target n_tokens".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from random syllables. Short words repeat often and long words rarely."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace random words, using a tiny vocabulary so that different copies share edits."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["x", "y"])
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable
) -> DataFrame:
    """Create a documents DataFrame, using the mapping's keys or sequential ids from 0."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_small_df(spark, rows, "doc_id long, text string")


# Expected edge-case texts after dropping null ids and deduplicating by id.
ODD_TEXTS = {
    -7: generate_text(1, 120),
    0: None,
    1: "",
    2: " \t\r\n\x0b\x0c",
    3: "One",
    4: "oNE",
    5: generate_text(1, 120),
    6: "É é 漢字 😀\x00 a b   İ ß é",
    8: "z" + generate_text(2, 90),
    9: generate_text(3, 100_000),
    10: "q" * 70_000,
    1 << 62: generate_text(4, 100),
}


def make_edge_case_docs_df(spark: SparkSession) -> DataFrame:
    """Return :data:`ODD_TEXTS` plus null ids, duplicate ids and conflicting column names."""
    rows = [
        *ODD_TEXTS.items(),
        (None, generate_text(4, 100)),
        (None, None),
        (8, ODD_TEXTS[8]),
        (8, "a"),
    ]
    docs_df = create_small_df(spark, rows, "doc_id long, text string")
    return docs_df.selectExpr(
        "*",
        "string(NULL) AS lang",
        "elt(int(pmod(doc_id, 3)) + 1, 'web', 'books', NULL) AS source",
        "bigint(length(text)) AS n_chars",
        *[f"'extra' AS {name}" for name in CONFLICTING_COLUMNS],
    )


def load_shared_table(name: str, scale: str = "sf0.01") -> list[dict]:
    """Load a shared test table as a list of row dicts."""
    return pq.read_table(f"{data_folder(scale)}/{name}.parquet").to_pylist()


def load_shared_texts(scale: str = "sf0.01") -> dict[int, str]:
    """Load the shared document texts, keyed by document id."""
    return {row["doc_id"]: row["text"] for row in load_shared_table("documents", scale)}


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict keyed by id, asserting that the ids are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
