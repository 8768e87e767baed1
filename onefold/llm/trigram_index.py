"""An inverted index of byte trigrams, with Boolean queries derived from regular expressions.

The index has one row per shard of up to 64 documents, so a posting list is a 64-bit bitmap and a
query is a bitwise expression that Spark evaluates natively. A query may return false positives,
but never false negatives (Cox, "Regular Expression Matching with a Trigram Index", 2012).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from re import _constants as syntax
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, map_filter, struct

from onefold.functions.shipping import register_pickle_by_value
from onefold.llm.arrays import Batches, RaggedArray, find_run_starts, slice_batches
from onefold.llm.words import ASCII_LOWER, translate

register_pickle_by_value(__name__)

# A trigram, or an "&" or "|" operator with its operands. None matches every document.
TrigramQuery = bytes | tuple[str, tuple] | None

_SLOT_BITS = 6
SHARD_DOCS = 1 << _SLOT_BITS
# A subpattern is expanded into exact strings only if it matches at most this many.
MAX_EXACT_STRINGS = 16
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPCODES = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


def build_trigram_index(texts: DataFrame) -> DataFrame:
    """Build index shards with ``doc_ids`` and a ``postings`` map from trigram to document bitmap.

    ASCII letters are lowercased. The index can be persisted and reused for any set of patterns.
    """
    return texts.mapInArrow(
        _build_index_shards, "doc_ids array<long>, postings map<int, long>"
    )


def find_candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each matching ``doc_id`` with the names of the queries it ``satisfies``."""
    hits = [
        struct(lit(name).alias("name"), expr(_posting_sql(query)).alias("bits"))
        for name, query in queries.items()
    ]
    typed_hits = array(*hits).cast("array<struct<name: string, bits: long>>")
    # Map lookups are linear scans, so filter the map down to the queried trigrams first.
    query_trigrams = sorted(
        {trigram for query in queries.values() for trigram in _iter_trigrams(query)}
    )
    postings = map_filter("postings", lambda trigram, _: trigram.isin(query_trigrams))
    return (
        index.withColumn("postings", postings)
        .select("doc_ids", typed_hits.alias("hits"))
        .selectExpr("posexplode(doc_ids) AS (slot, doc_id)", "hits")
        .selectExpr(
            "doc_id",
            "filter(hits, hit -> getbit(hit.bits, slot) = 1).name AS satisfies",
        )
        .where("size(satisfies) > 0")
    )


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a trigram query satisfied by every text that matches ``pattern`` under ``re.ASCII``."""
    return _sequence_query(regex_parser.parse(pattern, re.ASCII))


def _sequence_query(nodes: Iterable[tuple]) -> TrigramQuery:
    clauses, prefixes = [], {""}
    for opcode, value in nodes:
        strings = _exact_strings([(opcode, value)])
        if strings is None:
            clauses += [_any_string_query(prefixes), _node_query(opcode, value)]
            prefixes = {""}
        elif extended := _joined(prefixes, strings):
            prefixes = extended
        else:
            clauses.append(_any_string_query(prefixes))
            prefixes = _joined({text[-2:] for text in prefixes}, strings) or strings
    return _combine_queries("&", [*clauses, _any_string_query(prefixes)])


def _node_query(opcode: int, value: tuple) -> TrigramQuery:
    if opcode is syntax.BRANCH:
        return _combine_queries("|", map(_sequence_query, value[1]))
    if (opcode in _REPEAT_OPCODES and value[0] > 0) or _is_ascii_group(opcode, value):
        return _sequence_query(value[-1])
    return None


def _exact_strings(nodes: Iterable[tuple]) -> set[str] | None:
    """Return all strings the nodes match, or None if they cannot be enumerated within the limit."""
    strings = {""}
    for opcode, value in nodes:
        strings = _joined(strings, _node_exact_strings(opcode, value))
    return strings


def _node_exact_strings(opcode: int, value: tuple | int) -> set[str] | None:
    if opcode is syntax.LITERAL:
        return {chr(value)}
    if opcode is syntax.RANGE and value[1] - value[0] < MAX_EXACT_STRINGS:
        return set(map(chr, range(value[0], value[1] + 1)))
    if opcode in _ZERO_WIDTH_OPCODES:
        return {""}
    if _is_ascii_group(opcode, value):
        return _exact_strings(value[-1])
    if opcode is syntax.IN:
        alternatives = [[member] for member in value]
    elif opcode is syntax.BRANCH:
        alternatives = value[1]
    elif opcode in _REPEAT_OPCODES and value[1] < MAX_EXACT_STRINGS:
        alternatives = [
            list(value[2]) * n_repeats for n_repeats in range(value[0], value[1] + 1)
        ]
    else:
        return None
    expansions = [_exact_strings(alternative) for alternative in alternatives]
    return None if None in expansions else set().union(*expansions)


def _is_ascii_group(opcode: int, value: tuple) -> bool:
    """Return whether a node is a group that uses ASCII case folding, as the index does."""
    return opcode is syntax.SUBPATTERN and not value[1] & re.UNICODE


def _joined(prefixes: set[str] | None, suffixes: set[str] | None) -> set[str] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > MAX_EXACT_STRINGS
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _any_string_query(strings: set[str]) -> TrigramQuery:
    lowercased = sorted(
        {text.encode(errors="surrogatepass").lower() for text in strings}
    )
    trigrams = ([text[i : i + 3] for i in range(len(text) - 2)] for text in lowercased)
    return _combine_queries(
        "|", [_combine_queries("&", required) for required in trigrams]
    )


def _combine_queries(operator: str, queries: Iterable[TrigramQuery]) -> TrigramQuery:
    distinct = dict.fromkeys(queries)
    operands = tuple(query for query in distinct if query is not None)
    if not operands or (operator == "|" and None in distinct):
        return None
    return operands[0] if len(operands) == 1 else (operator, operands)


def _iter_trigrams(query: TrigramQuery) -> Iterator[int]:
    match query:
        case bytes():
            yield int.from_bytes(query)
        case (_, operands):
            for operand in operands:
                yield from _iter_trigrams(operand)


def _posting_sql(query: TrigramQuery) -> str:
    match query:
        case None:
            return "-1L"
        case bytes():
            return f"ifnull(postings[{int.from_bytes(query)}], 0L)"
        case (operator, operands):
            return "(" + f" {operator} ".join(map(_posting_sql, operands)) + ")"


def _build_index_shards(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        for start in range(0, len(batch), SHARD_DOCS):
            shard = batch.slice(start, SHARD_DOCS)
            trigrams, postings = _postings(RaggedArray.unpack(shard["text"]))
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(shard)], shard["doc_id"]
                    ),
                    "postings": pa.MapArray.from_arrays(
                        [0, len(trigrams)], trigrams, postings
                    ),
                }
            )


def _postings(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    data = translate(texts.values, ASCII_LOWER).astype(np.int32)
    slots = np.repeat(np.arange(len(texts), dtype=np.int32), texts.sizes)
    entries = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) << _SLOT_BITS | slots[2:]
    entries = np.sort(entries[slots[:-2] == slots[2:]])
    trigrams, slots = np.divmod(entries[find_run_starts(entries)], SHARD_DOCS)
    run_starts = find_run_starts(trigrams)
    return trigrams[run_starts], np.bitwise_or.reduceat(
        np.int64(1) << slots, run_starts
    )
