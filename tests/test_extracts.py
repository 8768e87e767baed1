"""Tests for ingesting raw CSV extracts. Lines are synthetic, many intentionally malformed."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest

from onefold.plans.loading import QUARANTINE_TABLE, extract_table, load_extracts
from onefold.queries import ingest
from onefold.sources.extracts import CELL_COLUMNS, FEEDS
from tests.brute_force import parse_csv_line
from tests.support import assert_same_rows, data_folder, write_tables

MERCHANT_HEADER = "source_system,source_key,merchant_name,tax_id,platform_sid"
FILES = {
    "plain": ("merchants", MERCHANT_HEADER),
    "reordered": (
        "addresses",
        '\ufeff"ZIP",City,source_key,source_system,address_1,state_code\r',
    ),
    "extra column": ("merchants", f"{MERCHANT_HEADER},zip"),
    "doubled column": ("merchants", f"{MERCHANT_HEADER},TAX_ID"),
    "renamed column": ("merchants", MERCHANT_HEADER.replace("tax_id", "fein")),
    "open quote in header": ("merchants", f'{MERCHANT_HEADER},"note'),
    "empty header": ("merchants", ""),
    "no header": ("merchants", None),
    "unknown feed": ("brokers", MERCHANT_HEADER),
}
VALID_CELLS = (
    "7",
    "007",
    "CRM",
    "",
    '""',
    " x ",
    '"a,b"',
    '"say ""hi"""',
    'a"b',
    '"12"',
    "é🚚",
)
INVALID_CELLS = ('"open', '"a"b', '"""', "1" * 19, "-5", "１２", "12\r", "12\n")
LONG_LINES = ('1,2,3,4,"' + "long, " * 20_000 + '"', "1,2,3,4," + '""' * 9_000)


def generate_dirty_lines() -> list[tuple]:
    rng, lines = random.Random(3), []
    for file_name, (feed, header) in FILES.items():
        raw_lines = [header, header, "", "\r", *LONG_LINES]
        for _ in range(200):
            cells = rng.choices(
                VALID_CELLS * 5 + INVALID_CELLS, k=rng.choice([5, 5, 6, 6, 2])
            )
            raw_lines.append(",".join(cells) + rng.choice(["", "", "\r"]))
        lines += [
            (file_name, line_no, feed, text)
            for line_no, text in enumerate(raw_lines, 1)
            if text is not None
        ]
    return lines + lines[::3]


def read_with_reference_parser(folder: str) -> tuple[list[tuple], list[tuple]]:
    lines = set(
        zip(*pq.read_table(f"{folder}/extract_lines.parquet").to_pydict().values())
    )
    headers = {
        file_name: raw_line.removesuffix("\r")
        for file_name, line_no, _, raw_line in lines
        if line_no == 1
    }
    loaded, rejected = [], []
    for file_name, line_no, feed, raw_line in lines:
        text = raw_line.removesuffix("\r")
        header = headers.get(file_name, "")
        if text in ("", header):
            continue
        columns, cells = parse_csv_line(
            header.removeprefix("\ufeff").lower()
        ) or [], parse_csv_line(text)
        row = {
            column: cell or None
            for column, cell in zip(columns, cells or [])
            if column in FEEDS.get(feed, ())
        }
        error_flags = {
            "BAD_HEADER": feed not in FEEDS
            or any(columns.count(column) != 1 for column in FEEDS[feed]),
            "BAD_QUOTES": cells is None,
            "CELL_COUNT": len(cells or []) != len(columns),
            "MISSING_KEY": not (row.get("source_system") and row.get("source_key")),
            "BAD_ZIP": not re.fullmatch("[0-9]{0,18}", row.get("zip") or ""),
        }
        reason = next(
            (error_code for error_code, failed in error_flags.items() if failed), None
        )
        if reason:
            rejected.append((file_name, line_no, feed, reason, raw_line))
        else:
            row["zip"] = row.get("zip") and int(row["zip"])
            loaded.append((file_name, line_no, feed, *map(row.get, CELL_COLUMNS)))
    return loaded, rejected


@pytest.mark.parametrize("source", ["messy", "shared"])
def test_loaded_and_quarantined_lines_match_reference_parser(spark, tmp_path, source):
    folder = data_folder("sf0.01")
    if source == "messy":
        folder = write_tables(tmp_path, {"extract_lines": generate_dirty_lines()})
    loaded, rejected = read_with_reference_parser(folder)
    assert len({reason for *_, reason, _ in rejected}) == 5
    assert_same_rows(ingest.load_extract_files(spark, folder), loaded)
    assert_same_rows(ingest.quarantine_extract_lines(spark, folder), rejected)


def test_load_extracts_is_idempotent(make_inputs, table_store):
    raw_lines = [MERCHANT_HEADER, "A,1,,,", "x"]
    first_file = [
        ("a", line_no, "merchants", text) for line_no, text in enumerate(raw_lines, 1)
    ]
    second_file = [("b", *line[1:]) for line in first_file]
    for batch in (first_file, first_file + second_file, second_file):
        load_extracts(table_store, make_inputs(extract_lines=batch)["extract_lines"])
    for table, line_no in ((extract_table("merchants"), 2), (QUARANTINE_TABLE, 3)):
        stored_df = table_store.read(table).select("file_name", "line_no")
        assert_same_rows(stored_df, [("a", line_no), ("b", line_no)])
