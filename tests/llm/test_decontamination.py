"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

from __future__ import annotations

import re

from onefold.llm import queries
from onefold.llm.decontamination import find_leaks, flag_contamination
from onefold.session import create_small_df
from tests.llm.texts import (
    ODD_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_docs_df,
    generate_text,
    load_shared_table,
    load_shared_texts,
)
from tests.support import assert_same_rows, data_folder

# Every token window contains a name, so a copy with different names never matches verbatim.
WORD_PROBLEM_TEMPLATE = (
    "{a} walks {n} {unit} to meet {b} at the market. If {c} then walks back with {d}, "
    "how many {again} has she covered?"
)
WORD_PROBLEM_DEFAULTS = {"a": "Alice", "b": "Bob", "c": "Alice", "d": "Bob", "n": 12}
WORD_PROBLEM_DEFAULTS |= {"unit": "miles", "again": "miles"}
ARITHMETIC_QUESTION = "Compute 12 km + 7 kg - 3 km + 9 kg - 5 km + 8 kg - 2 km"
SHORT_QUESTION = "Which metal melts in your hand?"


def make_word_problem(**overrides) -> str:
    return WORD_PROBLEM_TEMPLATE.format(**WORD_PROBLEM_DEFAULTS | overrides)


def make_benchmark_df(spark, rows):
    return create_small_df(spark, rows, "item_id long, text string")


def test_substituted_values_match_only_when_slots_are_consistent(spark):
    injected_texts = {
        0: make_word_problem(),
        1: make_word_problem().upper().replace(" ", " \n"),
        2: make_word_problem(
            a="Zoë Ann",
            c="Zoë Ann",
            b="Raj",
            d="Raj",
            n="1,250.5",
            unit="km",
            again="km",
        ),
        3: make_word_problem(n="twenty one"),
        4: make_word_problem(a="Zoë", b="Raj", c="Ines", d="Kofi"),
        5: make_word_problem(a="Zoë", b="Zoë", c="Zoë", d="Zoë"),
        6: make_word_problem(unit="km", again="hours"),
        7: " ".join(make_word_problem().split()[:10]),
        8: ARITHMETIC_QUESTION,
        9: "Compute 1 mile + 1 lb - 1 mile + 1 lb - 1 mile + 1 lb - 1 mile",
        10: SHORT_QUESTION.lower(),
        11: "Yes or no",
    }
    texts = {
        doc_id: f"{generate_text(doc_id, 30)} {text} {generate_text(-doc_id, 30)}"
        for doc_id, text in injected_texts.items()
    }
    benchmark_df = make_benchmark_df(
        spark,
        enumerate(
            [make_word_problem(), ARITHMETIC_QUESTION, SHORT_QUESTION, "Yes or no"]
        ),
    )
    leaks_df = find_leaks(documents(spark, texts), benchmark_df).drop("matched_tokens")
    full_matches = [(doc_id, 0, 1.0, doc_id > 1) for doc_id in range(4)] + [
        (8, 1, 1.0, False),
        (10, 2, 1.0, False),
    ]
    partial_match_between_units = (6, 0, 15 / 23, False)
    substituted_quantities_match = (9, 1, 1.0, True)
    assert_same_rows(
        leaks_df,
        [*full_matches, partial_match_between_units, substituted_quantities_match],
    )


def test_quantity_heavy_questions_match_with_substituted_values(spark):
    format_question = "{} ran {} in {} and {} ran {} in {}. Who was faster?".format
    item = format_question("Tom", "5 km", "20 minutes", "Sara", "3 km", "15 minutes")
    texts = {
        0: format_question("Raj", "8 miles", "2 hours", "Ines", "6 miles", "4 hours"),
        1: format_question(
            "Raj", "8 miles", "2 hours", "then Ines", "6 miles", "4 hours"
        ),
        2: format_question("Raj", "8 miles", "2 hours", "Raj", "6 kg", "4 days"),
    }
    leaks_df = find_leaks(
        documents(spark, texts), make_benchmark_df(spark, [(0, item)])
    )
    assert_same_rows(leaks_df, [(doc_id, 0, 18, 1.0, True) for doc_id in (0, 1)])


def test_quantities_without_item_words_match_only_verbatim(spark):
    distances = "4 km, 9 km, 2 km, 7 km, 5 km, 8 km, 3 km"
    other_distances = ", ".join(f"{n} km" for n in range(10, 20))
    item = f"Find the mean length of {distances}, 6 km"
    texts = {
        0: other_distances,
        1: f"stages of {other_distances}",
        2: distances,
        3: f"{distances}, 1 mile",
    }
    leaks_df = find_leaks(
        documents(spark, texts), make_benchmark_df(spark, [(0, item)])
    )
    assert_same_rows(leaks_df, [(doc_id, 0, 14, 14 / 21, False) for doc_id in (2, 3)])


def test_mostly_numeric_items_match_verbatim(spark):
    sort_question = "Sort " + ", ".join(str(n * n) for n in range(20))
    items = ["What is 1234 * 5678 + 91011 - 1213?", sort_question, "What is 2 + 2?"]
    injected_texts = [*items, "What is 5678 * 1234 + 1213 - 91011?", "What is 7?"]
    texts = {
        doc_id: f"{generate_text(doc_id, 30)} {text} 42"
        for doc_id, text in enumerate(injected_texts)
    }
    leaks_df = find_leaks(
        documents(spark, texts), make_benchmark_df(spark, enumerate(items))
    )
    assert_same_rows(leaks_df, [(0, 0, 6, 1.0, False), (1, 1, 21, 1.0, False)])


def test_shared_dataset_flags_are_consistent_with_ngram_overlap(spark):
    def extract_ngrams(text: str, width: int) -> set:
        words = re.findall(r"\w+", text.lower())
        return {
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        }

    def find_overlapping_docs(width: int) -> set:
        benchmark_ngrams = set().union(
            *[
                extract_ngrams(item["text"], width)
                for item in load_shared_table("benchmark")
            ]
        )
        return {
            doc_id
            for doc_id, text in load_shared_texts().items()
            if benchmark_ngrams & extract_ngrams(text, width)
        }

    rows_by_id = collect_by_id(
        queries.benchmark_contamination(spark, data_folder("sf0.01"))
    )
    flagged_ids = {doc_id for doc_id, row in rows_by_id.items() if row["contaminated"]}
    assert rows_by_id.keys() == load_shared_texts().keys()
    assert set() < find_overlapping_docs(13) <= flagged_ids <= find_overlapping_docs(8)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    passage = " ".join(ODD_TEXTS[9].split()[-20:])
    items = [
        (1, passage),
        (1, passage),
        (2, passage),
        (3, None),
        (4, ""),
        (None, ODD_TEXTS[5]),
    ]
    benchmark_df = make_benchmark_df(spark, items).selectExpr(
        "*", "0 AS id", "0 AS doc_id"
    )
    rows_by_id = collect_by_id(
        flag_contamination(make_edge_case_docs_df(spark), benchmark_df)
    )
    assert {doc_id: row["item_ids"] for doc_id, row in rows_by_id.items()} == {
        doc_id: [1, 2] if doc_id == 9 else [] for doc_id in ODD_TEXTS
    }


def test_empty_benchmark_flags_no_documents(spark):
    result_df = flag_contamination(
        documents(spark, [make_word_problem()]), make_benchmark_df(spark, [])
    )
    assert [row.contaminated for row in result_df.collect()] == [False]
