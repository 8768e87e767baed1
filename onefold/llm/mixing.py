"""Weighted mixing of data sources, implemented entirely in Spark SQL.

Each source's documents are concatenated in random order and split into blocks of words. The exact
block quota of each source is divided between the two halves of the output shards by multivariate
hypergeometric sampling, recursively down to single shards. Using only counts, this gives each shard
the composition that a global shuffle would (Sanders et al., "Efficient Parallel Random Sampling",
2018). Each shard then takes its own range of each source's sample indices, maps them to blocks
through a permutation, and shuffles them locally.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    create_map,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from onefold.llm.corpus import deduplicate_by_key
from onefold.operators.joins import broadcast_if_small
from onefold.operators.ordering import number_rows
from onefold.scratch import materialize_as_table

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
# A prime stride that does not divide n visits all of 0 .. n-1; no count is divisible by all three.
_PRIMES = (15_485_863, 32_452_843, 49_979_687)
_LEVELS_PER_STAGE = 6


@dataclass(frozen=True)
class MixLayout:
    """Block and shard settings for a mix. The number of shards is a power of two."""

    block_words: int = 2048
    shard_blocks: int = 1024
    min_shards: int = 8
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A sampled mix of sources.

    ``pieces`` lists document segments and their read order: the ``shard``, the block's ``position``
    and the ``offset`` in the block. Each spans ``n_words`` words of ``doc_id`` from ``first_word``.
    ``sizes`` contains every document's ``source``, ``size``, ``source_size`` and ``target``.
    """

    docs: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return :attr:`sizes` with ``taken``, the words sampled per document including repeats."""
        sampled_counts = self.pieces.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        return self.sizes.join(sampled_counts, "doc_id", "left").fillna({"taken": 0})

    def texts(self) -> DataFrame:
        """Return one document row per piece, with ``text`` sliced to that piece.

        The piece's columns are added, replacing any document columns with the same names.
        """
        piece_columns = [name for name in self.pieces.columns if name != "doc_id"]
        pieces = self.pieces.groupBy("doc_id").agg(
            collect_list(struct(*piece_columns)).alias("all")
        )
        words_sql = f"regexp_extract_all(row.text, r'[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]++[{_WHITESPACE_CHARS}]*+', 0)"
        slice_sql = "array_join(slice(words, int(piece.first_word) + 1, int(piece.n_words)), '')"
        return (
            self.docs.drop(*piece_columns)
            .selectExpr("doc_id", "struct(*) AS row")
            .join(pieces.hint("shuffle_hash"), "doc_id")
            .selectExpr(
                "row",
                f"""inline(flatten(transform(array({words_sql}), words ->
                        transform(all, piece -> struct({slice_sql} AS text, piece)))))""",
            )
            .select(col("row").withField("text", col("text")).alias("row"), "piece")
            .select("row.*", "piece.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float = 1.0,
    max_epochs: float = 1.0,
    layout: MixLayout = MixLayout(),
) -> Mix:
    """Sample ``share`` times the corpus word count from its sources, in proportion to their weights.

    ``weights`` is either a mapping by source name, where omitted sources get 0, or a sequence that
    is cycled over the sources in code point order. Each target is capped at ``max_epochs`` times
    the source size, and the excess is redistributed by weight. A source contributes exactly its
    target, rounded to a whole word, and repeats no word until all have been used. The result is
    deterministic for a given input and seed, regardless of partitioning.

    Words are split on ASCII whitespace; a null or blank text has none and is never sampled. A null
    ``source`` is treated as a separate source and sorts last. Rows with a null id are ignored, and
    duplicate ids are counted once. The root of the quota tree stores three numbers per source in a
    single row.
    """
    docs = deduplicate_by_key(docs)
    doc_sizes = materialize_as_table(
        docs.selectExpr(
            "doc_id",
            "source",
            f"bigint(ifnull(regexp_count(text, r'[^{_WHITESPACE_CHARS}]+'), 0)) AS size",
        )
    )
    totals = doc_sizes.groupBy("source").agg(
        expr("sum(size) source_size"), expr("count(*) n_docs")
    )
    sources, num_sources = number_rows(totals, [asc_nulls_last("source")], "source_no")
    sources = _with_targets(_with_weights(sources, weights), share, max_epochs)
    sources = materialize_as_table(sources.withColumnRenamed("source", "name"))
    shard_quotas = split_quotas(_compute_quotas(sources, layout), layout)

    sources = broadcast_if_small(sources, num_sources)
    doc_sizes = doc_sizes.join(sources, expr("source <=> name"))
    # Force a sort-merge join: Spark estimates the size of the sampled blocks from the single row
    # they are exploded from, and would otherwise broadcast them.
    pieces = (
        _assign_block_offsets(doc_sizes, layout)
        .join(
            _sample_blocks(shard_quotas, sources, layout).hint("merge"),
            ["source_no", "block"],
        )
        .withColumn("low", greatest("doc_start", "block_start"))
        .selectExpr(
            "shard",
            "position",
            "low - block_start AS offset",
            "doc_id",
            "low - doc_start AS first_word",
            "least(doc_start + size, block_end) - low AS n_words",
        )
        .where("n_words > 0")
    )
    return Mix(
        docs,
        doc_sizes.select("doc_id", "source", "size", "source_size", "target"),
        pieces,
    )


def split_quotas(quotas: DataFrame, layout: MixLayout) -> DataFrame:
    """Distribute each source's block quota across the shards.

    Each ``shard`` and ``source_no`` gets a range of ``blocks`` sample indices starting at
    ``first``. Shard totals differ by at most one block.
    """
    total_blocks = quotas.agg(F.sum("blocks")).first()[0] or 0
    num_shards = max(layout.min_shards, math.ceil(total_blocks / layout.shard_blocks))
    nodes = quotas.agg(
        expr(
            "sort_array(collect_list(struct(source_no, 0L AS first, blocks))) AS quotas"
        )
    ).withColumn("shard", expr("0L"))
    for level in range((num_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition("shard")
        nodes = _split_nodes(nodes, f"{layout.seed}, {level}, shard")
    return nodes.selectExpr("shard", "inline(quotas)")


def hypergeometric_sql(successes: str, total: str, draws: str, seed: str) -> str:
    """Build SQL that samples the success count in ``draws`` from ``total`` without replacement.

    Iterates over the possible counts using the ratio of consecutive probabilities, and selects one
    with the Gumbel-max trick. Tail counts whose combined probability is below 1e-21 by Hoeffding's
    bound are skipped.
    """
    mean = f"{draws} * ({successes} / {total})"
    max_deviation = f"5 * sqrt(least({successes}, {draws}))"
    lower_bound = (
        f"greatest(0, {draws} + {successes} - {total}, floor({mean} - {max_deviation}))"
    )
    upper_bound = f"least({successes}, {draws}, ceil({mean} + {max_deviation}))"
    uniform = f"(shiftrightunsigned(xxhash64({seed}, k), 12) + 0.5D) / {1 << 52}D"
    gumbel_score = f"(walk.weight - ln(-ln({uniform})))"
    pmf_ratio = f"({successes} - k) / (k + 1) * ({draws} - k) / ({total} - {successes} - {draws} + k + 1)"
    return f"""aggregate(
        sequence({lower_bound}, {upper_bound}),
        struct(0D AS weight, double('-inf') AS best, 0L AS count),
        (walk, k) -> struct(walk.weight + ln({pmf_ratio}) AS weight,
                            greatest(walk.best, {gumbel_score}) AS best,
                            if({gumbel_score} > walk.best, k, walk.count) AS count)).count"""


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = [
            (name, float(weight))
            for name, weight in weights.items()
            if name is not None
        ]
        weight_map = create_map(*[lit(value) for entry in entries for value in entry])
        mapped_weight = try_element_at(weight_map.cast("map<string, double>"), "source")
        weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(
            mapped_weight
        )
    else:
        weight_index = (col("source_no") - 1) % len(weights)
        weight = get(
            lit([float(weight) for weight in weights]), weight_index.cast("int")
        )
    return sources.withColumn("weight", greatest(weight, lit(0.0)))


def _with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add word targets, raising words per unit weight until uncapped sources cover the remainder."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    rate = 0.0
    while True:
        is_capped = weight * rate >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_rate = (
            (share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            target = least(cap, weight * rate)
            return sources.withColumns({"target": target, "owed": floor(target + 0.5)})
        rate = next_rate


def _compute_quotas(sources: DataFrame, layout: MixLayout) -> DataFrame:
    """Count the blocks each source needs for its full epochs plus any remaining words."""
    blocks_per_epoch = f"ceil(source_size / {layout.block_words})"
    remainder_blocks = f"ceil(owed % source_size / {layout.block_words})"
    blocks_sql = (
        f"(owed DIV source_size) * {blocks_per_epoch} + {remainder_blocks} AS blocks"
    )
    return sources.where("owed > 0").selectExpr("source_no", blocks_sql)


def _split_nodes(nodes: DataFrame, seed: str) -> DataFrame:
    """Split each node in two. The left child samples half of the blocks, one source at a time."""
    total_sql = "aggregate(quotas, 0L, (sum, quota) -> sum + quota.blocks)"
    sample_sql = hypergeometric_sql(
        "quota.blocks", "urn.total", "urn.draws", f"{seed}, quota.source_no"
    )
    left_counts_sql = f"""aggregate(
        quotas,
        struct({total_sql} AS total, {total_sql} DIV 2 AS draws, array_repeat(0L, 0) AS counts),
        (urn, quota) -> transform(array({sample_sql}), n -> struct(
            urn.total - quota.blocks AS total,
            urn.draws - n AS draws,
            array_append(urn.counts, n) AS counts))[0]).counts"""
    child_quota_sql = """struct(quota.source_no, quota.first + side * n AS first,
                      if(side = 0, n, quota.blocks - n) AS blocks)"""
    return (
        nodes.selectExpr("*", f"{left_counts_sql} AS to_left")
        .selectExpr("*", "explode(array(0, 1)) AS side")
        .selectExpr(
            f"filter(zip_with(quotas, to_left, (quota, n) -> {child_quota_sql}), q -> q.blocks > 0) quotas",
            "2 * shard + side AS shard",
        )
    )


def _sample_blocks(
    shard_quotas: DataFrame, sources: DataFrame, layout: MixLayout
) -> DataFrame:
    """Map each position in each shard to a range of words in its source.

    Every epoch reshuffles the full blocks and ends with the partial block, so only a source's last
    sampled block needs to be truncated to meet its target.
    """
    block_words = layout.block_words
    seed = layout.seed
    stride_sql = f"filter(array{_PRIMES}, prime -> full % prime != 0)[0]"
    permutation_sql = (
        f"(turn * {stride_sql} + pmod(xxhash64({seed}, source_no, epoch), full)) % full"
    )
    shuffle_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "source_no", "draw"), "source_no", "draw"
    )
    return (
        shard_quotas.repartition("shard")
        .selectExpr(
            "shard", "source_no", "explode(sequence(first, first + blocks - 1)) AS draw"
        )
        .withColumn("position", row_number().over(shuffle_window) - 1)
        .join(sources, "source_no")
        .selectExpr(
            "*",
            f"source_size DIV {block_words} AS full",
            f"draw DIV ceil(source_size / {block_words}) AS epoch",
            f"draw % ceil(source_size / {block_words}) AS turn",
        )
        .withColumn("block", expr(f"if(turn < full, {permutation_sql}, turn)"))
        .selectExpr(
            "shard",
            "position",
            "source_no",
            "block",
            f"block * {block_words} AS block_start",
            f"block_start + least({block_words}, owed - epoch * source_size - turn * {block_words}) block_end",
        )
    )


def _assign_block_offsets(doc_sizes: DataFrame, layout: MixLayout) -> DataFrame:
    """Compute each document's word offset in its source, with one row per ``block`` it overlaps.

    The cumulative sum is computed within hash buckets and then across them, so no task processes
    more than roughly the square root of a source's row count.
    """
    bucketed = (
        doc_sizes.where("size > 0")
        .withColumn("lot", xxhash64(lit(layout.seed), "doc_id"))
        .selectExpr(
            "doc_id",
            "size",
            "source_no",
            "lot",
            "pmod(lot, ceil(sqrt(n_docs))) AS pile",
        )
    )
    source_cumsum = F.sum("words").over(Window.partitionBy("source_no").orderBy("pile"))
    bucket_offsets = (
        bucketed.groupBy("source_no", "pile")
        .agg(F.sum("size").alias("words"))
        .select("source_no", "pile", (source_cumsum - col("words")).alias("pile_start"))
    )
    bucket_cumsum = F.sum("size").over(
        Window.partitionBy("source_no", "pile").orderBy("lot", "doc_id")
    )
    first_block, last_block = (
        f"({offset}) DIV {layout.block_words}"
        for offset in ("doc_start", "doc_end - 1")
    )
    return (
        bucketed.join(bucket_offsets, ["source_no", "pile"])
        .withColumn("doc_end", col("pile_start") + bucket_cumsum)
        .withColumn("doc_start", expr("doc_end - size"))
        .selectExpr(
            "doc_id",
            "size",
            "source_no",
            "doc_start",
            f"explode(sequence({first_block}, {last_block})) block",
        )
    )
