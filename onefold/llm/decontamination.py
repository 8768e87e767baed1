"""Benchmark contamination detection, robust to changed numbers, names and units.

Benchmark items and documents are converted to :mod:`templates`, whose token windows are joined by
hash. Matching windows with the same relative offset form an alignment, within which only windows
with consistent slot bindings count.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from onefold.llm.corpus import materialize_for_join, prepare_texts, deduplicate_by_key
from onefold.llm.templates import (
    LITERAL_VIEW,
    NAME,
    WINDOW_SCHEMA,
    WORD,
    item_windows,
    probed_windows,
)
from onefold.operators.frames import with_costly_columns
from onefold.operators.joins import broadcast_if_small
from onefold.scratch import materialize_as_table

WINDOW_TOKENS = 8
# Items with fewer tokens than this never match, since they could occur in any text by chance.
# Items that only fall below the minimum after adjacent slots are merged are matched verbatim.
MIN_ITEM_TOKENS = 5
# Slots alone match any list of quantities, so a match with different slot values must cover this
# many of the item's words, or all of them if it has fewer.
MIN_MATCHED_WORDS = WINDOW_TOKENS // 2
# Maximum number of 64-bit blocks in the Bloom filter of benchmark windows.
MAX_PREFILTER_BLOCKS = 1 << 21


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_tokens: int = 13
) -> DataFrame:
    """Return one row per document and benchmark ``item_id`` whose ``text`` the document contains.

    Matching windows must cover ``min_tokens`` of the item's tokens, or all of a shorter item.
    Verbatim windows always count. A window with different slot values only counts if its bindings
    are consistent: values repeated in the item must repeat in the document, and distinct names must
    stay distinct. Its alignment must also include a matching word, and the document must match
    ``MIN_MATCHED_WORDS`` words, or all of the item's words if it has fewer. Matching ignores case
    and punctuation. Each row includes ``matched_tokens``, their ``coverage`` of the item, and a
    ``reparameterised`` flag for matches with different slot values.

    Null and empty texts never match. Rows with a null id are ignored in both inputs, documents are
    deduplicated by ``doc_id``, and items that share an id are all searched for under that id.
    """
    return _match_benchmark_items(prepare_texts(docs), benchmark, min_tokens)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, min_tokens: int = 13
) -> DataFrame:
    """Aggregate :func:`find_leaks` to one row per document, including uncontaminated documents.

    The columns are ``doc_id``, ``contaminated``, the sorted ``item_ids``, the maximum
    ``coverage`` and whether any item is ``reparameterised``.
    """
    texts = prepare_texts(docs)
    leaks_by_doc = (
        _match_benchmark_items(texts, benchmark, min_tokens)
        .groupBy("doc_id")
        .agg(
            expr("sort_array(collect_list(item_id)) AS item_ids"),
            expr("max(coverage) AS coverage"),
            expr("any(reparameterised) AS reparameterised"),
        )
    )
    return texts.join(leaks_by_doc, "doc_id", "left").selectExpr(
        "doc_id",
        "item_ids IS NOT NULL AS contaminated",
        "ifnull(item_ids, array()) AS item_ids",
        "ifnull(coverage, 0) AS coverage",
        "reparameterised IS TRUE AS reparameterised",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_tokens: int = 13
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, preserving all input columns."""
    contaminated_ids = (
        find_leaks(docs, benchmark, min_tokens).select("doc_id").distinct()
    )
    return deduplicate_by_key(docs).join(
        materialize_for_join(contaminated_ids), "doc_id", "left_anti"
    )


def _match_benchmark_items(
    texts: DataFrame, benchmark: DataFrame, min_tokens: int
) -> DataFrame:
    items = (
        benchmark.select("item_id", "text").dropna().withColumn("id", xxhash64("text"))
    )
    item_texts = items.select("id", "text").distinct()
    count_covered = "size(array_distinct(flatten(collect_set({}))))".format
    has_min_words = f"{count_covered('words')} >= least(n_words, {MIN_MATCHED_WORDS})"
    best_matches = (
        _find_alignments(texts.withColumnRenamed("doc_id", "id"), item_texts)
        .groupBy("doc_id", "id", "view", "n_tokens", "n_words")
        .agg(
            expr(
                f"if({has_min_words}, {count_covered('places')}, {count_covered('copied')}) AS matched_tokens"
            ),
            expr(f"every(verbatim) OR NOT ({has_min_words}) AS verbatim"),
        )
        .where(f"matched_tokens >= least(n_tokens, {min_tokens})")
        .groupBy("doc_id", "id")
        .agg(
            expr(
                "max(struct(matched_tokens / n_tokens coverage, verbatim, matched_tokens)) m"
            )
        )
    )
    return (
        best_matches.join(
            items.select("id", "item_id").distinct().hint("rebalance"), "id"
        )
        .groupBy("doc_id", "item_id")
        .agg(F.max("m").alias("m"))
        .selectExpr(
            "doc_id",
            "item_id",
            "m.matched_tokens",
            "m.coverage",
            "NOT m.verbatim reparameterised",
        )
    )


def _find_alignments(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Return each alignment with the item positions (``places``) covered by its consistent windows.

    Of those positions, ``words`` lists the non-slot tokens and ``copied`` those in a verbatim
    window. An alignment with no matching words keeps only its verbatim windows.
    """
    benchmark_windows = materialize_as_table(
        items.mapInArrow(
            partial(item_windows, width=WINDOW_TOKENS, min_width=MIN_ITEM_TOKENS),
            WINDOW_SCHEMA,
        )
    )
    collect_widths = "collect_set(size(types)) FILTER (WHERE view = {})".format
    num_windows, *widths = benchmark_windows.selectExpr(
        "count(*)", *map(collect_widths, range(LITERAL_VIEW + 1))
    ).first()
    doc_windows = texts.mapInArrow(
        partial(
            probed_windows,
            widths=widths,
            sieve=_build_prefilter(benchmark_windows, num_windows),
        ),
        WINDOW_SCHEMA,
    ).selectExpr(
        "view", "key", "id AS doc_id", "place AS doc_place", "fillers AS doc_fillers"
    )

    bindings_sql = f"""filter(
        transform(types, (type, at) -> struct(type, fillers[at] AS old, doc_fillers[at] AS new)),
        slot -> slot.type != {WORD})"""
    positions_sql = "sequence(place, place + size(types) - 1)"
    window_sql = f"""struct(
        {positions_sql} AS places, filter({positions_sql}, (spot, at) -> types[at] = {WORD}) AS words,
        {bindings_sql} AS slots, fillers = doc_fillers AS verbatim)"""
    conflict_sql = f"""slot.old = other.old AND slot.new != other.new
        OR slot.type = {NAME} AND slot.new = other.new AND slot.old != other.old"""
    conflicting_slots = expr(
        f"filter(slots, slot -> exists(slots, other -> {conflict_sql}))"
    )
    consistent_windows = expr(
        "filter(windows, w -> w.verbatim OR NOT arrays_overlap(w.slots, clashing))"
    )
    union = "sort_array(array_distinct(flatten({})))".format
    return (
        doc_windows.join(
            broadcast_if_small(benchmark_windows, num_windows), ["view", "key"]
        )
        .groupBy(
            "doc_id", "id", "view", "n_tokens", "n_words", expr("doc_place - place")
        )
        .agg(expr(f"collect_list({window_sql}) AS windows"))
        .transform(
            with_costly_columns, slots=expr("array_distinct(flatten(windows.slots))")
        )
        .transform(with_costly_columns, clashing=conflicting_slots)
        .transform(with_costly_columns, sound=consistent_windows)
        .withColumn("words", expr(union("sound.words")))
        .withColumn("copied", expr(union("filter(sound, w -> w.verbatim).places")))
        .withColumn(
            "places", expr(f"if(size(words) = 0, copied, {union('sound.places')})")
        )
        .withColumn(
            "verbatim", expr("size(words) = 0 OR forall(sound, w -> w.verbatim)")
        )
    )


def _build_prefilter(windows: DataFrame, num_windows: int) -> np.ndarray:
    """Build a blocked Bloom filter that prunes nearly all corpus windows before the join."""
    bloom_filter = np.zeros(
        min(MAX_PREFILTER_BLOCKS, 4 << num_windows.bit_length()), np.int64
    )
    bitmask_sql = (
        "shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63))"
    )
    blocks = (
        windows.groupBy(expr(f"shiftright(key, 12) & {len(bloom_filter) - 1} AS block"))
        .agg(expr(f"bit_or({bitmask_sql}) AS bits"))
        .toArrow()
    )
    bloom_filter[blocks["block"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom_filter
