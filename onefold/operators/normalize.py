"""Normalize source rows into comparable records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, md5, unhex

from onefold.functions import cleaning, words
from onefold.operators.staging import padded_zip_sql
from onefold.sources.schemas import RECORD_KEY

NORMALIZED_COLUMNS = (
    "record_id",
    "source_system",
    "source_key",
    "platform_sid",
    "name_norm",
    "suffix",
    "ein_hash",
    "ein_valid",
    "street_norm",
    "city_norm",
    "zip5",
    "search_text",
    "source_record_hash",
)
# The raw columns included in a record's change detection hash, in order.
FINGERPRINT_COLUMNS = (
    "record_id",
    "merchant_name",
    "tax_id",
    "address_1",
    "city",
    "zip5",
)


@dataclass(frozen=True)
class CleaningRules:
    """Word lists and patterns used for normalization. The defaults target US merchants."""

    name_noise: str = cleaning.NAME_NOISE_PATTERN
    legal_suffixes: Sequence[str] = cleaning.LEGAL_SUFFIXES
    tax_id_length: int = cleaning.TAX_ID_LENGTH
    placeholder_tax_ids: Sequence[str] = cleaning.PLACEHOLDER_TAX_IDS
    street_endings: Mapping[str, str] = field(
        default_factory=cleaning.STREET_SUFFIXES.copy
    )


MERCHANT_CLEANING = CleaningRules()


def assemble_records(records: DataFrame, addresses: DataFrame) -> DataFrame:
    """Left join staged records to their addresses and add ``record_id``."""
    joined = records.join(addresses, list(RECORD_KEY), "left")
    return joined.withColumn("record_id", cleaning.record_id())


def clean_names(
    df: DataFrame,
    column: str = "merchant_name",
    noise: str = cleaning.NAME_NOISE_PATTERN,
) -> DataFrame:
    """Add ``name_clean``: the name uppercased, trimmed and stripped of punctuation."""
    return df.withColumn("name_clean", cleaning.clean_name(column, noise))


def split_legal_suffix(
    df: DataFrame,
    column: str = "name_clean",
    suffixes: Sequence[str] = cleaning.LEGAL_SUFFIXES,
) -> DataFrame:
    """Add ``name_norm`` and ``suffix``, so that names match regardless of legal suffix."""
    return df.withColumns(
        {
            "name_norm": cleaning.strip_legal_suffix(column, suffixes),
            "suffix": cleaning.extract_legal_suffix(column, suffixes),
        }
    )


def validate_identifier(
    df: DataFrame,
    column: str = "tax_id",
    length: int = cleaning.TAX_ID_LENGTH,
    placeholders: Sequence[str] = cleaning.PLACEHOLDER_TAX_IDS,
) -> DataFrame:
    """Add ``ein_digits`` and ``ein_valid``."""
    with_digits = df.withColumn("ein_digits", cleaning.extract_digits(column))
    is_valid = cleaning.is_valid_identifier(col("ein_digits"), length, placeholders)
    return with_digits.withColumn("ein_valid", is_valid)


def hash_identifier(
    df: DataFrame, column: str = "ein_digits", valid: str = "ein_valid"
) -> DataFrame:
    """Add ``ein_hash``, the SHA-256 of a valid id.

    The digest keeps plaintext ids out of match tables. It does not anonymize them: a nine-digit
    id can be brute-forced.
    """
    return df.withColumn("ein_hash", expr(f"if({valid}, sha2({column}, 256), NULL)"))


def pack_digests(df: DataFrame) -> DataFrame:
    """Convert the ``ein_hash`` from :func:`hash_identifier` to binary, preserving comparisons.

    Hex strings compress poorly in shuffles, and the binary form is half the size.
    """
    return df.withColumn("ein_hash", unhex("ein_hash"))


def unpack_digests(df: DataFrame, columns: Sequence[str] = ("ein_hash",)) -> DataFrame:
    """Convert binary digests from :func:`pack_digests` back to hex strings."""
    return df.withColumns({name: lower(F.hex(name)) for name in columns})


def normalize_address(
    df: DataFrame,
    street: str = "address_1",
    city: str = "city",
    endings: Mapping[str, str] = cleaning.STREET_SUFFIXES,
) -> DataFrame:
    """Add ``street_norm`` and ``city_norm``, expanding street suffixes before normalizing case."""
    return df.withColumns(
        {
            "street_norm": cleaning.normalize_text(
                cleaning.expand_street_suffix(street, endings)
            ),
            "city_norm": cleaning.normalize_text(city),
        }
    )


def build_search_text(
    df: DataFrame,
    required: Sequence[str] = ("address_1", "city"),
    optional: Sequence[str] = ("state_code", "zip5"),
) -> DataFrame:
    """Add ``search_text``, the single-line address; null if any ``required`` column is null."""
    parts = [f"upper(trim({name}))" for name in required]
    parts += [f"ifnull({name}, '')" for name in optional]
    return df.withColumn("search_text", expr(" || ' ' || ".join(parts)))


def fingerprint_rows(
    df: DataFrame, columns: Sequence[str] = FINGERPRINT_COLUMNS
) -> DataFrame:
    """Add ``source_record_hash`` for change detection in later runs."""
    return df.withColumn(
        "source_record_hash", md5(cleaning.concat_null_as_empty("|", *columns))
    )


def with_normalized_columns(
    df: DataFrame, rules: CleaningRules = MERCHANT_CLEANING
) -> DataFrame:
    """Add all normalized columns to rows containing a record's id, raw values and address."""
    if "zip5" not in df.columns:
        df = df.selectExpr("*", padded_zip_sql())
    return (
        df.transform(clean_names, noise=rules.name_noise)
        .transform(split_legal_suffix, suffixes=rules.legal_suffixes)
        .transform(
            validate_identifier,
            "tax_id",
            rules.tax_id_length,
            rules.placeholder_tax_ids,
        )
        .transform(hash_identifier)
        .transform(normalize_address, endings=rules.street_endings)
        .transform(build_search_text)
        .transform(fingerprint_rows)
    )


def normalize(
    records: DataFrame, addresses: DataFrame, rules: CleaningRules = MERCHANT_CLEANING
) -> DataFrame:
    """Return one normalized row per staged record and address.

    Duplicates are kept so that the data quality checks can detect them.
    """
    assembled = assemble_records(records, addresses)
    return with_normalized_columns(assembled, rules).selectExpr(*NORMALIZED_COLUMNS)


def with_extended_normalization(
    df: DataFrame,
    suffixes: Sequence[str] = words.EXTENDED_LEGAL_SUFFIXES,
    abbreviations: Mapping[str, str] = words.STREET_ABBREVIATIONS,
) -> DataFrame:
    """Derive ``name_ext`` and ``street_ext``, which also normalize accents and abbreviations."""
    tokenized = df.select(
        "record_id",
        words.words_of("merchant_name").alias("name"),
        words.words_of("address_1").alias("street"),
    )
    return tokenized.select(
        "record_id",
        words.join_words(words.drop_trailing(col("name"), suffixes)).alias("name_ext"),
        words.join_words(words.replace_words(col("street"), abbreviations)).alias(
            "street_ext"
        ),
    )
