"""Sample input rows for the tests. All names, tax ids, addresses and people are fictional."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

BASE_TIMESTAMP = datetime(2026, 1, 1, tzinfo=UTC)
FIELDS = ("name_norm", "street_norm", "zip5", "city_norm")
DEFAULT_COMPARATORS = ("JAROWINKLER", "JAROWINKLER", "EXACT", "EXACT")


def weight_rows(
    version: str, weights: str, comparators=DEFAULT_COMPARATORS
) -> list[tuple]:
    settings = zip(FIELDS, comparators, map(Decimal, weights.split()))
    return [(version, *setting) for setting in settings]


def threshold_rows(version: str, auto: str, review: str) -> list[tuple]:
    return [
        (version, "AUTO_MATCH", Decimal(auto)),
        (version, "STEWARD_REVIEW", Decimal(review)),
    ]


RULES = {
    "field_weights": [
        *weight_rows("v1", "0.45 0.30 0.15 0.10"),
        *weight_rows("v1", "0.05"),
        *weight_rows("v2", "0.60 0.25 0.10 0.05"),
        *weight_rows(
            "v3", "0.40 0.35 0.15 0.10", ["EDITDISTANCE"] * 2 + ["EXACT", "JAROWINKLER"]
        ),
        *weight_rows("v4", "0.50 0.20"),
        ("v4", "zip5", "EXACT", None),
    ],
    "match_thresholds": [
        *threshold_rows("v1", "0.90", "0.70"),
        *threshold_rows("v2", "0.96", "0.80"),
        *threshold_rows("v3", "0.80", "0.60"),
        *threshold_rows("v5", "0.88", "0.72"),
    ],
    "source_priority": [
        ("v1", "legal_name", "LEDGER", 1, "PRIORITY"),
        ("v1", "legal_name", "CRM", 2, "PRIORITY"),
        ("v1", "legal_name", "CRM", 7, "PRIORITY"),
        ("v1", "legal_name", "ASSET", 3, "PRIORITY"),
        ("v1", "legal_name", "PORTAL", 0, None),
        ("v1", "address", "ANY", None, "RECENCY"),
        ("v2", "address", "ASSET", 1, "PRIORITY"),
        ("v2", "address", "LEDGER", 1000, "PRIORITY"),
        ("v2", "address", None, 1, "PRIORITY"),
    ],
    "survivorship_policy": [
        ("v1", "legal_name", "PRIORITY", "SKIP_NULLS"),
        ("v1", "address", "RECENCY", "SKIP_NULLS"),
        ("v1", "address", "RECENCY", "SKIP_NULLS"),
        ("v1", "ein_hash", "VALID_FIRST", "SKIP_NULLS"),
        ("v2", "legal_name", "RECENCY", None),
        ("v2", "address", "PRIORITY", "KEEP_NULLS"),
        ("v2", "ein_hash", "VALID_FIRST", "KEEP_NULLS"),
        ("v2", "phone", "PRIORITY", "SKIP_NULLS"),
        ("v2", "address", "LONGEST", "SKIP_NULLS"),
    ],
    "blocking_rules": [
        ("v1", "tax_id", "ein_hash"),
        ("v1", "in_use", "zip5 + first_token(name_norm)"),
        ("v2", "in_use_again", "zip5 + first_token(name_norm)"),
        ("v2", "building", "zip5 + street_norm"),
        ("v2", "long", "city_norm + name_norm + street_norm"),
        ("v2", "unknown_term", "zip5 + phone"),
        ("v2", "no_key", None),
    ],
    "golden_key_standard": [("v1", "MERCHANT", "ENT"), ("v1", "BROKER", "BRK")],
}

SCENARIO = RULES | {
    "merchants": [
        ("LEDGER", "31", "Kestrel Marine Supply Ltd", "41-7003001"),
        ("CRM", "K-7", "Kestrel Marine", None, "31"),
        ("PORTAL", "905", "Kestrel Marine Supplies", "41-7003010"),
        ("LEDGER", "64", "Kestrel Marina Cafe"),
        ("ASSET", "12", "Kestrel Upholstery and Window Blinds Co"),
        ("LEDGER", "270", "Oddny's Pottery", "83-2040608"),
        ("ASSET", "55", "Studio Oddny", "832040608"),
        ("CRM", "V-2", "Vantreese Orthodont"),
        ("LEDGER", "1180", "Vantreese Orthodontics Corp"),
        ("LEDGER", "402", "Pike Noodle Bar", "27-5550101"),
        ("LEDGER", "403", "Pike Noodle Bar", "27-5550177"),
        ("CRM", "N-9", "Nine Hills Cidery"),
        ("LEDGER", "88", "9 Hills Cidery Inc", "00-0000000"),
        ("PORTAL", "13", "Umber Print Shop", "00-0000000"),
    ],
    "merchant_addresses": [
        ("LEDGER", "31", "740 Slipway Ave", "Tarn Bay", "ME", 4611),
        ("PORTAL", "905", "742 Slipway Ave", "Tarn Bay", "ME", 4611),
        ("LEDGER", "64", "3 Lighthouse Walk", "Tarn Bay", "ME", 4611),
        ("ASSET", "12", "6150 Foundry Ct", "North Tarn", "ME", 4611),
        ("LEDGER", "270", "19 Kiln Row", "Esker", "MN", 55604),
        ("ASSET", "55", "PO Box 311", "Esker", "MN", 55605),
        ("CRM", "V-2", "2201 Larkspur Way", "Mesa Alta", "NM", 87507),
        ("LEDGER", "1180", "2201 Larkspur Way", "Mesa Alta", "NM", 87507),
        ("LEDGER", "402", "77 Arcade Pl", "Fennick", "WA", 98104),
        ("LEDGER", "403", "77 Arcade Pl", "Fennick", "WA", 98104),
        ("CRM", "N-9", "4 Press House Rd", "Aldous", "VT", 5443),
        ("LEDGER", "88", "4 Press House Rd", "Aldous", "VT", 5443),
        ("PORTAL", "13", "260 Canal Ter", "Quill", "RI", 2860),
    ],
    "steward_decisions": [
        ("LEDGER:31__PORTAL:905", "MERGE", "kim", date(2025, 8, 4)),
        ("LEDGER:402__LEDGER:403", "KEEP_SEPARATE", "lee", date(2025, 11, 20)),
    ],
}

_SOURCE_SYSTEMS = ("LEDGER", "LEDGER", "CRM", "ASSET", "PORTAL")
_NAME_PREFIXES = ("Alder", "Birch", "Cedar", "The Alder", "9 Hill")
_BUSINESS_TYPES = (
    "Bakery",
    "Baking",
    "Dental Care",
    "Motors",
    "Café",
    "Equipment Rental",
)
_NAME_SUFFIXES = ("", "", " LLC", ", Inc.", " co", "  Ltd", "s", " Co LLC")
_OAK_STREET_VARIANTS = ("Oak ST", "Oak St", "Oak Street")
_STREETS = (
    *_OAK_STREET_VARIANTS,
    "Mill Rd.",
    "Tüñel Ave",
    "🚚 Yard",
    "Quarry Pkwy Ste 4",
)
_EDGE_CASE_NAMES = (
    None,
    "",
    "  ",
    "Ωμέγα",
    "LLC",
    "Alder\tBakery\n",
    "a|b",
    'Birch "B" Bakery',
)
_EDGE_CASE_STREETS = (
    None,
    None,
    "",
    " 1 Oak ST ",
    "1 Oak ST\n",
    "1 WEST",
    "c/o " + "long way " * 12,
)
_EDGE_CASE_TAX_IDS = (
    None,
    None,
    None,
    "",
    "00-0000000",
    "000000001",
    "1234",
    "１２３４５６７８９",
)
_EDGE_CASE_KEYS = ("", " ", "a__b", "x_", "007", "é", "\U0001f69a", "～")
_HEAD_OFFICE_ADDRESS = ("9 Hub", "Ayr", "OH", 8462)
_ZIPS = (501, 7307, 43215, 73071234, 0, -12, 99999, 60601, 10001, 30301, 94105, 2134)
_DECISION_VALUES = ("MERGE",) * 2 + ("KEEP_SEPARATE",) * 3 + ("SPLIT", "merge", None)


def generate_dirty_tables(
    seed: int, num_businesses: int = 70
) -> dict[str, list[tuple]]:
    """Generate small input tables with a high rate of realistic data quality issues."""
    rng = random.Random(seed)
    businesses = [_generate_business(rng, i) for i in range(num_businesses)]
    source_keys = [*_EDGE_CASE_KEYS, *map(str, range(num_businesses * 3))]
    business_by_key = {
        (rng.choice(_SOURCE_SYSTEMS), key): rng.choice(businesses)
        for key in source_keys + source_keys[::9]
    }
    rows_by_key = {
        key: _generate_source_variant(rng, business, source_keys)
        for key, business in business_by_key.items()
    }
    chain_keys = [f"link{i}" for i in rng.sample(range(26), 26)]
    for key, next_key in zip(chain_keys, [*chain_keys[1:], None]):
        rows_by_key["CRM", key] = (
            f"{key} Holdings",
            None,
            next_key,
            None,
            None,
            None,
            None,
        )
    for i in range(24):
        tax_id = (None, None, "55-5555555", f"77-77777{i:02}")[i % 4]
        rows_by_key["PORTAL", f"copy{i}"] = (
            "House Account",
            tax_id,
            None,
            *_HEAD_OFFICE_ADDRESS,
        )

    merchants, addresses = [], []
    for key, row in [
        *rows_by_key.items(),
        *[(("CRM", None), _generate_source_variant(rng, businesses[0], source_keys))]
        * 2,
    ]:
        for version in [row] * rng.choice([1] * 9 + [2]):
            merchants.append((*key, *version[:3], _random_timestamp(rng)))
        if rng.random() < 0.92:
            addresses.append((*key, *row[3:], _random_timestamp(rng)))
        if key in business_by_key and rng.random() < 0.12:
            variant = _generate_source_variant(rng, business_by_key[key], source_keys)
            merchants.append((*key, *variant[:3], _random_timestamp(rng)))
            addresses.append((*key, *variant[3:], _random_timestamp(rng)))
    addresses.append(("LEDGER", "orphan", "1 Lost Lane", "Ayr", "OH", 501))
    return RULES | {
        "merchants": rng.sample(merchants, len(merchants)) + merchants[:3],
        "merchant_addresses": rng.sample(addresses, len(addresses)) + addresses[:3],
        "merchant_changes": _generate_changes(
            rng, list(rows_by_key), businesses, source_keys
        ),
        **_generate_decisions_and_labels(rng, business_by_key, list(rows_by_key)),
    }


def _generate_business(rng: random.Random, index: int) -> tuple:
    tax_id = "99-9999999" if index % 11 == 0 else f"12-{index:07}"
    name = f"{rng.choice(_NAME_PREFIXES)} {rng.choice(_BUSINESS_TYPES)}"
    return (
        name,
        tax_id,
        f"{rng.randint(1, 999)} {rng.choice(_STREETS)}",
        rng.choice(_ZIPS),
    )


def _generate_source_variant(
    rng: random.Random, business: tuple, source_keys: list[str]
) -> tuple:
    """Generate a noisy source record: name, tax id, platform_sid, street, city, state and zip."""
    name, tax_id, street, zip_code = business

    def keep_or_replace(value, keep_probability, replacements):
        return value if rng.random() < keep_probability else rng.choice(replacements)

    return (
        keep_or_replace(name + rng.choice(_NAME_SUFFIXES), 0.88, _EDGE_CASE_NAMES),
        keep_or_replace(
            keep_or_replace(tax_id, 0.7, ["3" + tax_id[1:]]), 0.5, _EDGE_CASE_TAX_IDS
        ),
        keep_or_replace(None, 0.9, [*source_keys, "nowhere"]),
        keep_or_replace(
            keep_or_replace(street, 0.7, [street.upper(), "PO Box 7"]),
            0.88,
            _EDGE_CASE_STREETS,
        ),
        keep_or_replace("Dayton", 0.8, [None, "", " dayton ", "Ñuble"]),
        keep_or_replace("OH", 0.8, [None, "", "oh"]),
        keep_or_replace(zip_code, 0.88, [None, None, *_ZIPS[:3]]),
    )


def _random_timestamp(rng: random.Random) -> datetime | None:
    return rng.choice(
        [None, *(BASE_TIMESTAMP - timedelta(days=days) for days in (-90, 1, 1, 400))]
    )


def _generate_changes(
    rng: random.Random,
    record_keys: list[tuple],
    businesses: list[tuple],
    source_keys: list[str],
) -> list:
    hot_key_rows = [
        _generate_source_variant(rng, businesses[1], source_keys) for _ in range(3)
    ]
    hot_key_rows += [
        (*hot_key_rows[0][:3], street, *hot_key_rows[0][4:]) for street in (None, "")
    ]
    target_keys = [
        *record_keys[::4],
        *[("ASSET", f"new{i}") for i in range(15)],
        ("CRM", None),
    ]
    changes = []
    for change_id in range(150):
        op = rng.choice(["UPSERT"] * 7 + ["DELETE"] * 2 + ["upsert"])
        if change_id % 3 == 0:
            key = record_keys[9]
            row = rng.choice(hot_key_rows)
        else:
            key = rng.choice(target_keys)
            row = _generate_source_variant(
                rng, rng.choice(businesses[:25]), source_keys
            )
        event_time = BASE_TIMESTAMP + timedelta(hours=12 * rng.randint(14, 26))
        event_time += timedelta(microseconds=rng.choice([0, 0, 1]))
        arrival_delay = timedelta(hours=rng.choice([0, 0, 1, 2, 100, 900]))
        values = [None] * len(row) if op == "DELETE" else row
        changes.append(
            (change_id, op, *key, *values, event_time, event_time + arrival_delay)
        )
    return changes + rng.sample(changes, 15)


def _generate_decisions_and_labels(
    rng: random.Random, business_by_key: dict, record_keys: list[tuple]
) -> dict[str, list[tuple]]:
    business_by_id = {
        ":".join(key): business for key, business in business_by_key.items()
    }
    business_by_id |= {
        ":".join(key): ("House", "", "", 8462)
        for key in record_keys
        if key[1].startswith("copy")
    }
    same_zip_pairs = [
        (a, b)
        for a in business_by_id
        for b in business_by_id
        if a < b and business_by_id[a][3] == business_by_id[b][3]
    ]
    true_matches = [
        (a, b) for a, b in same_zip_pairs if business_by_id[a] == business_by_id[b]
    ]
    decisions, labels = [], []
    for a, b in rng.choices(true_matches, k=170) + rng.choices(same_zip_pairs, k=70):
        case_id = rng.choice(
            [f"{a}__{b}"] * 12 + [f"{b}__{a}", f" {a}__{b}", f"{a}__{a}", a, None]
        )
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            reviewer = rng.choice(["kim", "reviewer_01", None])
            review_date = rng.choice([date(2025, 7, 1), date(2025, 11, 1), None])
            decisions.append(
                (case_id, rng.choice(_DECISION_VALUES), reviewer, review_date)
            )
            is_match = rng.choice(
                [business_by_id[a] == business_by_id[b]] * 12 + [True, False, None]
            )
            labels.append((*rng.sample([a, b], 2), is_match, reviewer, review_date))
    decisions += [("", "MERGE"), ("__", "MERGE"), (f"{a}__", "SPLIT"), (None,)]
    labels += [(a, a, True), (a, "CRM:unknown", False)]
    return {
        "steward_decisions": decisions + decisions[:9],
        "pair_labels": labels + labels[:9],
    }
