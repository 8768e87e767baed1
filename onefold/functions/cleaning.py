"""Native Spark expressions that normalize names, tax ids and addresses for matching."""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    regexp_substr,
    rtrim,
    trim,
    upper,
)

ColumnOrName = Column | str

# Characters to remove from business names. Allowed characters are listed individually because Java
# matches a mix of ranges and single characters over ten times more slowly on many threads.
NAME_NOISE_PATTERN = f"[^{string.ascii_letters}{string.digits} &]"
# Legal entity suffixes that may end a business name.
LEGAL_SUFFIXES = ("LLC", "INC", "CORP", "CO", "LTD")
# Abbreviations to expand at the end of a street address.
STREET_SUFFIXES = {"ST": "STREET"}
# Values that source systems store when they have no tax id.
PLACEHOLDER_TAX_IDS = ("000000000", "000000001")
TAX_ID_LENGTH = 9


def record_id(
    system: ColumnOrName = "source_system", key: ColumnOrName = "source_key"
) -> Column:
    """Build the record id ``system:key``, or null if the key is null."""
    return concat(system, lit(":"), key)


def normalize_text(text: ColumnOrName) -> Column:
    """Trim surrounding spaces and convert to uppercase."""
    return upper(trim(text))


def clean_name(name: ColumnOrName, noise: str = NAME_NOISE_PATTERN) -> Column:
    """Normalize a name. ``noise`` characters are removed, not replaced: ``A-1`` becomes ``A1``."""
    return normalize_text(regexp_replace(name, noise, ""))


def strip_legal_suffix(
    name: ColumnOrName, suffixes: Sequence[str] = LEGAL_SUFFIXES
) -> Column:
    """Remove the last word of a cleaned name if it is a legal suffix."""
    return rtrim(regexp_replace(name, " " + _suffix_pattern(suffixes), ""))


def extract_legal_suffix(
    name: ColumnOrName, suffixes: Sequence[str] = LEGAL_SUFFIXES
) -> Column:
    """Return the legal suffix that ends a cleaned name, or null. No word boundary is required."""
    return regexp_substr(name, lit(_suffix_pattern(suffixes)))


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]", "")


def is_valid_identifier(
    digits: Column,
    length: int = TAX_ID_LENGTH,
    placeholders: Sequence[str] = PLACEHOLDER_TAX_IDS,
) -> Column:
    """Check that ``digits`` has the expected length and is not a placeholder. Never null."""
    return F.length(digits).eqNullSafe(length) & ~digits.isin(*placeholders)


def expand_street_suffix(
    street: ColumnOrName, endings: Mapping[str, str] = STREET_SUFFIXES
) -> ColumnOrName:
    """Expand an abbreviated word at the very end of a street address (case-sensitive)."""
    for abbreviation, expansion in endings.items():
        street = regexp_replace(
            street, r"(?<!\w)" + _suffix_pattern([abbreviation]), expansion
        )
    return street


def concat_null_as_empty(separator: str, *values: ColumnOrName) -> Column:
    """Concatenate values, treating nulls as empty strings to preserve field positions."""
    empty = lit("")
    return concat_ws(separator, *[coalesce(value, empty) for value in values])


def _suffix_pattern(suffixes: Sequence[str]) -> str:
    return "(?:" + "|".join(map(re.escape, suffixes)) + r")\z"
