from __future__ import annotations

from datetime import UTC, datetime

import pytest

from onefold import Inputs, SchemaError, TableStore
from onefold.plans.loading import profile_columns, load_csv_tables
from onefold.session import create_small_df
from onefold.sources import store
from onefold.sources.csv import write_csv
from tests.support import assert_same_rows


@pytest.fixture
def table(spark):
    return lambda rows: create_small_df(spark, rows, "id int, value string")


def test_multi_table_update_is_atomic(table_store, table):
    table_store.replace("one", table([(1, "old")]))
    with pytest.raises(InterruptedError), table_store.update() as draft:
        draft.replace_all({"one": table([(1, "new")]), "two": table([])})
        draft.notes["done"] = True
        assert_same_rows(table_store.read("one"), [(1, "old")])
        raise InterruptedError
    release = TableStore(table_store.spark, table_store.root).current()
    assert_same_rows(release.read("one"), [(1, "old")])
    assert "two" not in release and not release.notes


def test_release_is_isolated_from_later_overwrites(table_store, table):
    table_store.replace("one", table([(1, "old")]))
    previous_release = table_store.current()
    table_store.replace("one", table([(2, "new")]))
    assert_same_rows(previous_release.read("one"), [(1, "old")])
    assert_same_rows(table_store.read("one"), [(2, "new")])


def test_second_concurrent_commit_fails(table_store, table):
    with pytest.raises(FileExistsError), table_store.update():
        table_store.replace("one", table([]))


@pytest.mark.parametrize("size", [4, 40])
def test_merge_applies_upserts_and_deletes_across_compactions(
    table_store, table, monkeypatch, size
):
    monkeypatch.setattr(store, "COMBINE_EVERY", 3)
    expected = dict.fromkeys(range(size), "start")
    table_store.replace("one", table(expected.items()))
    batches = [
        ({1: "a", 99: "b"}, [2]),
        ({2: None}, [1, 2]),
        ({}, [99]),
        ({1: "c"}, []),
        ({}, [77]),
    ]
    for upserts, deletes in batches:
        with table_store.update() as draft:
            draft.merge(
                "one",
                table(upserts.items()),
                ["id"],
                table((key, "") for key in deletes),
            )
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        assert_same_rows(table_store.read("one"), expected.items())
        assert len(table_store.current().folders("one")) <= 3


def test_compaction_preserves_appended_rows(table_store, table, monkeypatch):
    monkeypatch.setattr(store, "COMBINE_EVERY", 2)
    for row_id in range(6):
        with table_store.update() as draft:
            draft.append("one", table([(row_id, None)]))
    assert_same_rows(table_store.read("one"), [(row_id, None) for row_id in range(6)])
    assert len(table_store.current().folders("one")) == 3


def test_append_rejects_schema_mismatch(table_store, table):
    table_store.replace("one", table([]))
    with pytest.raises(ValueError, match="holds"), table_store.update() as draft:
        draft.append("one", table([]).drop("value"))


def test_inputs_accept_catalog_table_with_extra_columns_and_narrower_types(
    spark, make_inputs
):
    ranks_df = make_inputs()["source_priority"]
    source_df = ranks_df.selectExpr(
        "0 AS extra", "* EXCEPT (priority)", "smallint(priority) AS priority"
    )
    source_df.createOrReplaceTempView("ranks")
    actual_df = Inputs(spark, {"source_priority": "ranks"})["source_priority"]
    assert actual_df.dtypes == ranks_df.dtypes
    assert_same_rows(actual_df, ranks_df)


def test_inputs_reject_missing_column_or_type_mismatch(spark, make_inputs):
    addresses_df = make_inputs()["merchant_addresses"]
    invalid_inputs = {
        "no column city": addresses_df.drop("city"),
        "zip is string": addresses_df.withColumn("zip", addresses_df.city),
    }
    for message, invalid_df in invalid_inputs.items():
        with pytest.raises(SchemaError, match=message):
            Inputs(spark, {"merchant_addresses": invalid_df}).open("merchant_addresses")


# Synthetic names that exercise CSV quoting, escaping and encoding.
EDGE_CASE_STRINGS = [
    *[
        "007",
        " padded ",
        " ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "NULL",
        "null",
        "#1",
        "é🚚",
    ],
    *[
        "one\ntwo",
        "one\r\ntwo",
        "end\r",
        "\n",
        "back\\slash\\",
        '\\"',
        "\ufeffmark",
        "\t",
        "a\0b",
    ],
]


def test_csv_round_trip_preserves_values_except_empty_strings(
    make_inputs, table_store, tmp_path
):
    timestamp = datetime(2025, 11, 2, 4, 15, 0, 123456, UTC)
    rows = [(text, text, text, None, text, timestamp) for text in EDGE_CASE_STRINGS] + [
        (None,) * 6
    ] * 2
    merchants_df = make_inputs(merchants=[*rows, ("A", "")])["merchants"]
    write_csv(merchants_df, f"{tmp_path}/merchants.csv")
    for _ in range(2):
        load_csv_tables(table_store, str(tmp_path), ["merchants"])
    assert_same_rows(table_store.read("merchants"), [*rows, ("A", *[None] * 5)])

    profile_df = profile_columns(table_store.current(), ["merchants"]).drop(
        "table_name"
    )
    expected = [
        (
            "source_key",
            len(rows) + 1,
            3,
            len(EDGE_CASE_STRINGS),
            len("".join(EDGE_CASE_STRINGS)),
        ),
        ("tax_id", len(rows) + 1, len(rows) + 1, 0, 0),
        ("last_modified_ts", len(rows) + 1, 3, 1, None),
    ]
    assert_same_rows(
        profile_df.where(profile_df.column_name.isin([e[0] for e in expected])),
        expected,
    )


@pytest.mark.parametrize(
    "text",
    [
        "version,min_score,band\nv1,0.9,0.9\n",
        "version,band\nv1,A\n",
        "version,band,min_score\nv1,A,x",
    ],
)
def test_csv_schema_mismatch_aborts_load(table_store, tmp_path, text):
    (tmp_path / "match_thresholds.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE|TASK_WRITE_FAILED"):
        load_csv_tables(table_store, str(tmp_path), ["match_thresholds"])
    assert not table_store.current().tables
