from __future__ import annotations

import random
from hashlib import md5, sha256

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from onefold import CleaningRules, SchemaError
from onefold.functions import similarity
from onefold.functions.letters import jaro_winkler_upper_bound_sql, char_signature
from onefold.operators import normalize
from onefold.operators.staging import stage_addresses, stage_records
from onefold.session import create_small_df
from tests import brute_force
from tests.support import assert_same_rows

TEXT = (
    st.none()
    | st.text("abé🚚 \0", max_size=14)
    | st.text("ab", min_size=60, max_size=70)
)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(TEXT, TEXT), max_size=20))
@example([("MARTHA", "MARHTA"), ("DIXON", "DICKSONX"), ("", ""), ("", "a")])
@example([("ab" * 300, "ba" * 200)])
def test_jaro_winkler_matches_reference_implementation(pairs):
    left, right = (
        pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1)
    )
    expected = [brute_force.jaro_winkler_pct(*pair) for pair in pairs]
    assert similarity.jaro_winkler_percents(left, right).to_pylist() == expected


def test_comparators_count_code_points_and_handle_null_or_empty_strings(spark):
    cases = [
        ("MARTHA", "MARHTA", 96, 66, 0),
        ("é🚚a", "é🚚b", 82, 66, 0),
        ("same", "same", 100, 100, 100),
        ("", "", 0, 0, 100),
        ("", "a", 0, 0, 0),
        (None, "a", None, None, 0),
    ]
    pairs_df = create_small_df(
        spark, [case[:2] for case in cases], "a string, b string"
    )
    comparators = (
        similarity.jaro_winkler_pct,
        similarity.edit_distance_pct,
        similarity.exact_pct,
    )
    assert_same_rows(
        pairs_df.select("*", *[compare(col("a"), col("b")) for compare in comparators]),
        cases,
    )


def test_jaro_winkler_upper_bound_is_valid_and_selective(spark):
    rng = random.Random(0)
    alphabets = ["AB", "ABCDE 0", "".join(map(chr, range(32, 300))) + "🚚"]

    def random_text(alphabet: str) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice([0, 1, 3, 8, 20, 400])))

    rows = [
        (random_text(alphabet), random_text(alphabet)) for alphabet in alphabets * 3_000
    ]
    rows += [(left, left[:5] + right[:2] + left[6:]) for left, right in rows]
    scored_df = create_small_df(spark, rows, "a string, b string").select(
        char_signature("a").alias("left"),
        char_signature("b").alias("right"),
        similarity.jaro_winkler_pct("a", "b").alias("pct"),
    )
    results = scored_df.selectExpr(
        "pct", f"100 * {jaro_winkler_upper_bound_sql('left', 'right')}"
    ).collect()
    assert all(pct <= upper_bound + 1e-8 for pct, upper_bound in results)
    assert sum(upper_bound < 80 for _, upper_bound in results) > len(results) / 3


def check_cases(
    spark, input_column: str, cases: list[tuple], transform, *output_columns: str
) -> None:
    """Check a transform against cases of the form ``(input_value, *expected_outputs)``."""
    input_df = create_small_df(
        spark, [case[:1] for case in cases], f"{input_column} string"
    )
    assert_same_rows(transform(input_df).select(input_column, *output_columns), cases)


def test_name_cleaning_strips_punctuation_accented_letters_and_one_legal_suffix(spark):
    cases = [
        ("A-1 Café, Inc.", "A1 CAF", "INC"),
        ("Fresco", "FRESCO", "CO"),
        ("Oak Co LLC", "OAK CO", "LLC"),
        (" Moss  &\tSons   ltd\n", "MOSS  &SONS", "LTD"),
        ("LLC", "LLC", "LLC"),
        ("Ωμέγα", "", None),
        (None, None, None),
    ]

    def transform(df):
        return normalize.split_legal_suffix(normalize.clean_names(df))

    check_cases(spark, "merchant_name", cases, transform, "name_norm", "suffix")


def test_tax_id_validation_requires_nine_ascii_digits_and_rejects_placeholders(spark):
    # These tax ids are fictional.
    digest = sha256(b"111111111").hexdigest()
    valid_cases = [(tax_id, True, digest) for tax_id in ("11-1111111", "x111111111")]
    invalid_ids = [
        "00-0000000",
        "00-0000001",
        "1234",
        "1234567890",
        "１２３４５６７８９",
        "",
        None,
    ]

    def transform(df):
        return normalize.hash_identifier(normalize.validate_identifier(df))

    cases = valid_cases + [(tax_id, False, None) for tax_id in invalid_ids]
    check_cases(spark, "tax_id", cases, transform, "ein_valid", "ein_hash")


def test_address_normalization_expands_only_trailing_uppercase_st(spark):
    cases = [
        (" 1 Oak ST", "1 OAK STREET"),
        ("éST", "ÉSTREET"),
        ("1 Oak St", "1 OAK ST"),
        ("1 OAK ST.", "1 OAK ST."),
        ("1 OAK ST ", "1 OAK ST"),
        ("\t1 OAK ST\n", "\t1 OAK ST\n"),
        ("1 WEST", "1 WEST"),
        ("Hauptstraße", "HAUPTSTRASSE"),
        ("", ""),
        (None, None),
    ]

    def transform(df):
        return normalize.normalize_address(df, city="address_1")

    check_cases(spark, "address_1", cases, transform, "street_norm")


def test_extended_normalization_handles_case_accents_abbreviations_and_is_idempotent(
    spark,
):
    cases = [
        ("Café O’Neil Co., L.L.C.", "CAFE ONEIL", "CAFE ONEIL CO LLC"),
        (
            "12 St. Mary's Ave, Ste #4",
            "12 ST MARYS AVE STE 4",
            "12 STREET MARYS AVENUE SUITE 4",
        ),
        ("Limited Company", "LIMITED", "LIMITED COMPANY"),
        ("Ωμέγα-２\tinc", "ΩΜΕΓΑ ２", "ΩΜΕΓΑ ２ INC"),
        (" & ", None, None),
        (None, None, None),
    ]

    def normalize_rows(rows):
        schema = "record_id string, merchant_name string, address_1 string"
        return normalize.with_extended_normalization(
            create_small_df(spark, rows, schema)
        )

    assert_same_rows(normalize_rows([case[:1] * 3 for case in cases]), cases)
    assert_same_rows(normalize_rows(cases), cases)


def test_zips_are_padded_or_truncated_to_five_characters(make_inputs):
    zips = {501: "00501", 73071234: "73071", 0: "00000", -12: "00-12", None: None}
    inputs = make_inputs(
        merchant_addresses=[
            ("A", str(raw_zip), None, None, None, raw_zip) for raw_zip in zips
        ]
    )
    staged_df = stage_addresses(inputs["merchant_addresses"]).select(
        "source_key", "zip5"
    )
    assert_same_rows(
        staged_df, [(str(raw_zip), zip5) for raw_zip, zip5 in zips.items()]
    )


def test_stage_records_supports_column_mapping(spark):
    schema = "source_system string, `acct.no` int, name string, tax_id string, platform_sid int"
    source_df = create_small_df(spark, [("NEW", 7, " Moss ", None, 8)], schema)
    staged_df = stage_records(
        source_df, {"source_key": "acct.no", "merchant_name": "name"}
    )
    assert_same_rows(staged_df, [("NEW", "7", " Moss ", None, "8")])
    with pytest.raises(SchemaError, match="merchant_name, source_key"):
        stage_records(source_df)


def test_normalize_applies_custom_cleaning_rules(make_inputs):
    inputs = make_inputs(
        merchants=[("A", "1", "Müller GmbH", "99-9999999")],
        merchant_addresses=[("A", "1", "2 Elm Ave", None, "OH", 501)],
    )
    rules = CleaningRules(r"[^\p{L} ]", ["GMBH"], 9, ["999999999"], {"Ave": "Avenue"})
    staged_dfs = stage_records(inputs["merchants"]), stage_addresses(
        inputs["merchant_addresses"]
    )
    row = normalize.normalize(*staged_dfs, rules).first()
    assert (row.name_norm, row.ein_valid, row.street_norm) == (
        "MÜLLER",
        False,
        "2 ELM AVENUE",
    )
    assert row.search_text is None
    hash_input = "A:1|Müller GmbH|99-9999999|2 Elm Ave||00501"
    assert row.source_record_hash == md5(hash_input.encode()).hexdigest()
