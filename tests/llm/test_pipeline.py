"""Tests for the output of each corpus pipeline stage."""

from __future__ import annotations

import corpus_pipeline
from onefold.llm.queries import read_table
from onefold.llm.secret_scan import DEFAULT_RULES
from onefold.scratch import materialize_as_table
from onefold.session import create_small_df
from tests.llm.test_jaccard_join import all_pairs_join
from tests.llm.texts import (
    ODD_TEXTS,
    collect_by_id,
    make_edge_case_docs_df,
    load_shared_table,
    load_shared_texts,
)
from tests.support import data_folder


def collect_stage_outputs(spark, docs, folder: str) -> list:
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize_as_table(stage(spark, outputs[-1], folder)))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    return outputs[1:]


def texts_in(docs) -> dict:
    return {doc_id: row["text"] for doc_id, row in collect_by_id(docs).items()}


def has_secret(text: str) -> bool:
    return any(span for rule in DEFAULT_RULES for span in rule.find(text))


def test_each_stage_processes_previous_stage_output(spark):
    folder = data_folder("sf0.01")
    *intermediate_dfs, mixed_df = collect_stage_outputs(
        spark, read_table(spark, folder, "documents"), folder
    )
    high_quality, deduplicated, decontaminated, redacted = map(
        texts_in, intermediate_dfs
    )

    label_matches = [
        (row["doc_id"] in high_quality) == row["quality"]
        for row in load_shared_table("labels")
    ]
    assert high_quality.items() <= load_shared_texts().items() and sum(
        label_matches
    ) > 0.97 * len(label_matches)
    assert (
        deduplicated.keys()
        == {component_id for _, _, component_id, _ in all_pairs_join(high_quality)}
        != high_quality.keys()
    )
    benchmark_items = [item["text"] for item in load_shared_table("benchmark")]
    contaminated_ids = {
        doc_id
        for doc_id, text in deduplicated.items()
        if any(item in text for item in benchmark_items)
    }
    assert (
        contaminated_ids
        and not contaminated_ids & decontaminated.keys()
        and len(decontaminated) > 0.9 * len(deduplicated)
    )
    changed_ids = {
        doc_id for doc_id, text in decontaminated.items() if redacted[doc_id] != text
    }
    assert changed_ids and changed_ids == {
        doc_id for doc_id, text in decontaminated.items() if has_secret(text)
    }
    assert not any(map(has_secret, redacted.values()))

    pieces = mixed_df.collect()
    assert all(
        p.text in redacted[p.doc_id] and p.n_chars == len(p.text) for p in pieces
    )
    total_words = sum(len(text.split()) for text in redacted.values())
    assert (
        abs(sum(len(piece.text.split()) for piece in pieces) - 1.5 * total_words) <= 10
    )


def test_edge_case_rows_pass_through_with_empty_labels(spark, tmp_path):
    create_small_df(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = create_small_df(
        spark, [(1, ODD_TEXTS[8])], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    *_, redacted_df, mixed_df = collect_stage_outputs(
        spark, make_edge_case_docs_df(spark), str(tmp_path)
    )
    assert texts_in(redacted_df) == {
        doc_id: ODD_TEXTS[doc_id] for doc_id in ODD_TEXTS.keys() - {4, 5, 8}
    }
    assert {row.target for row in mixed_df.collect()} == {"extra"}


def test_empty_input_returns_no_rows(spark):
    folder = data_folder("sf0.001")
    empty_df = read_table(spark, folder, "documents").limit(0)
    assert collect_stage_outputs(spark, empty_df, folder)[-1].count() == 0
