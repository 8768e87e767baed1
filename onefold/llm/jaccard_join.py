"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated before the join. The rest are assigned to
:mod:`seed_regions`, and each region is recursively partitioned into :mod:`voronoi` cells around a
few pivots: across the cluster while it is too large for one task, then locally within the task.

Pivots cannot split a dense cluster of near-duplicates. Its core is linked in linear time using only
the triangle inequality. Each member outside the core is compared with all other members, in tiles
distributed across tasks. Candidate pairs are never materialized as rows.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, mode, pmod, xxhash64

from onefold.functions.shipping import register_pickle_by_value
from onefold.graph.components import component_labels
from onefold.llm import voronoi
from onefold.llm.arrays import Batches, RaggedArray, mix64, slice_batches
from onefold.llm.corpus import materialize_for_join, prepare_texts, deduplicate_by_key
from onefold.llm.seed_regions import assign_seed_regions
from onefold.llm.words import shingle_sets
from onefold.operators.frames import union_by_name
from onefold.operators.joins import KeySet, broadcast_if_small, join_summary
from onefold.scratch import materialize_as_table

register_pickle_by_value(__name__)

# Maximum region load for a single task. Load is the shingle count plus a fixed overhead per member.
TASK_LOAD = 3_000_000
MEMBER_OVERHEAD = 1_500

_FINGERPRINT_COLUMNS = ["n_shingles", "sum", "scrambled_sum"]
_MEMBER_COLUMNS = ["doc_id", "copies", "load", "shingles"]


def jaccard_join(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents are linked when the Jaccard similarity of their shingle sets is at least
    ``min_percent`` (inclusive). Each connected component is identified by its smallest id. Words
    are split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A
    text with too few words forms a single shingle; a null or blank text has no shingles or links.
    Rows with a null id are ignored, and duplicate ids are counted once.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be between 1 and 100")
    texts = prepare_texts(docs)
    members = _group_identical_sets(texts, shingle_words)
    representatives = members.where("doc_id = representative")
    duplicate_ids = members.where("doc_id != representative").select("doc_id")
    texts = KeySet(duplicate_ids).drop(texts, "doc_id")

    regions = _assign_initial_regions(
        texts, representatives, shingle_words, min_percent
    )
    edges = _join_regions(regions, min_percent)
    components = component_labels(
        edges.selectExpr("doc_id AS record_a", "root AS record_b")
    )
    link_counts = edges.groupBy(expr("doc_id AS node")).agg(expr("sum(links) AS links"))
    linked = components.join(link_counts, "node").withColumnRenamed(
        "node", "representative"
    )
    return join_summary(members, linked, "representative", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "ifnull(root, representative) AS component_id",
        "ifnull(links, 0) + copies - 1 AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the full row with the smallest id in each :func:`jaccard_join` component."""
    duplicates = jaccard_join(docs, shingle_words, min_percent).where(
        "doc_id != component_id"
    )
    return deduplicate_by_key(docs).join(
        materialize_for_join(duplicates.select("doc_id")), "doc_id", "left_anti"
    )


def _group_identical_sets(texts: DataFrame, width: int) -> DataFrame:
    """Group documents by shingle set and label each with its ``representative`` and group size."""
    schema = "doc_id long, n_shingles long, sum long, scrambled_sum long"
    fingerprints = materialize_as_table(
        texts.mapInArrow(partial(_compute_fingerprints, width=width), schema)
    )
    groups = (
        fingerprints.where("n_shingles > 0")
        .groupBy(*_FINGERPRINT_COLUMNS)
        .agg(expr("min(doc_id) AS first"), expr("count(*) AS copies"))
    )
    return materialize_as_table(
        join_summary(fingerprints, groups, _FINGERPRINT_COLUMNS, "left").selectExpr(
            "doc_id",
            "n_shingles",
            "ifnull(first, doc_id) AS representative",
            "ifnull(copies, 1) AS copies",
        )
    )


def _assign_initial_regions(
    texts: DataFrame, representatives: DataFrame, width: int, percent: int
) -> DataFrame:
    assignments = assign_seed_regions(
        texts, representatives.select("doc_id", "n_shingles"), width, percent
    )
    regions_by_size_sql = (
        "sort_array(collect_list(struct(-count, xxhash64(seed) AS id))).id AS regions"
    )
    candidates = materialize_as_table(
        join_summary(assignments, assignments.groupBy("seed").count(), "seed")
        .groupBy("doc_id")
        .agg(expr(regions_by_size_sql))
        .join(representatives, "doc_id")
    )
    candidate_texts = KeySet(candidates.select("doc_id")).keep(texts, "doc_id")
    shingles = candidate_texts.mapInArrow(
        partial(_pack_shingle_sets, width=width), "doc_id long, shingles binary"
    )
    # A pair is compared only in the first region containing both, so earlier regions become marks.
    return (
        materialize_as_table(shingles.join(candidates, "doc_id"))
        .withColumn("load", col("n_shingles") + MEMBER_OVERHEAD)
        .selectExpr("*", "posexplode(regions) AS (earlier, region)")
        .selectExpr(*_MEMBER_COLUMNS, "region", "slice(regions, 1, earlier) AS marks")
    )


def _join_regions(members: DataFrame, percent: int, depth: int = 0) -> DataFrame:
    """Self-join each region, returning ``doc_id``, a connected ``root`` and partial ``links`` counts."""
    large_regions = materialize_as_table(
        members.groupBy("region")
        .agg(expr("sum(load) AS region_load"), expr("count(*) AS size"))
        .where(f"region_load > {TASK_LOAD} AND size > 2")
        .withColumn("parts", expr(f"least(size, ceil(2 * region_load / {TASK_LOAD}))"))
    )
    num_large_regions = large_regions.count()
    if num_large_regions == 0:
        return _join_in_tasks(members, percent)

    large_regions = broadcast_if_small(large_regions, num_large_regions)
    large_region_members = members.join(large_regions, "region")
    routes = materialize_as_table(_route_to_cells(large_region_members, percent))
    split_decisions = materialize_as_table(
        routes.groupBy("region", "cell")
        .agg(expr("sum(load) AS load"), expr("sum(if(is_guest, 0, load)) AS at_home"))
        .groupBy("region")
        .agg(
            expr(
                f"sum(pow(load, 2)) <= {voronoi.CUT_FRACTION} * pow(sum(at_home), 2) AS is_cut"
            )
        )
    )
    routes = routes.join(
        broadcast_if_small(split_decisions, num_large_regions), "region"
    )
    any_split, all_split = split_decisions.selectExpr(
        "any(is_cut)", "every(is_cut)"
    ).first()

    task_members = members.join(large_regions, "region", "left_anti")
    results = []
    if any_split:
        results.append(
            _join_regions(
                _partition_into_cells(members, routes.where("is_cut"), depth),
                percent,
                depth + 1,
            )
        )
    if not all_split:
        dense_routes = routes.where("NOT is_cut AND NOT is_guest")
        results.append(_link_core_members(dense_routes.where("is_core")))
        task_members = union_by_name(
            task_members, _split_into_tiles(_with_core_marks(members, dense_routes))
        )
    return union_by_name(_join_in_tasks(task_members, percent), *results)


def _partition_into_cells(
    members: DataFrame, routes: DataFrame, depth: int
) -> DataFrame:
    routed = members.join(routes.drop("copies", "load"), ["region", "doc_id"])
    marks_sql = _append_mark_sql("is_guest", f"'guest', {depth}")
    return materialize_as_table(
        routed.selectExpr(*_MEMBER_COLUMNS, "xxhash64(region, cell) region", marks_sql)
    )


def _with_core_marks(members: DataFrame, routes: DataFrame) -> DataFrame:
    routed = members.join(routes.drop("copies", "load"), ["region", "doc_id"])
    return materialize_as_table(
        routed.selectExpr(
            *_MEMBER_COLUMNS, "region", _append_mark_sql("is_core", "'core'")
        )
    )


def _join_in_tasks(members: DataFrame, percent: int) -> DataFrame:
    sorted_members = members.repartition("region").sortWithinPartitions(
        "region", "doc_id"
    )
    join_partition = partial(voronoi.join_regions, percent=percent)
    return materialize_as_table(
        sorted_members.mapInArrow(join_partition, "doc_id long, root long, links long")
    )


def _link_core_members(core: DataFrame) -> DataFrame:
    totals = core.groupBy("region").agg(
        expr("min(doc_id) root"), expr("sum(copies) total")
    )
    linked = join_summary(core, totals, "region")
    return materialize_as_table(
        linked.selectExpr("doc_id", "root", "total - copies AS links")
    )


def _route_to_cells(members: DataFrame, percent: int) -> DataFrame:
    """Assign members to cells in parallel, replicating a region's pivots to each of its parts."""
    pivots = (
        members.withColumn("lot", xxhash64("region", "doc_id"))
        .groupBy("region", pmod("lot", lit(voronoi.NUM_PIVOTS)))
        .agg(expr("min_by(doc_id, lot) AS doc_id"))
        .select("region", "doc_id")
    )
    pivots = members.join(
        materialize_for_join(pivots), ["region", "doc_id"]
    ).selectExpr("*", "true AS is_pivot", "explode(sequence(0, parts - 1)) AS part")
    return (
        members.selectExpr(
            "*", "false AS is_pivot", "pmod(xxhash64(doc_id), parts) AS part"
        )
        .unionByName(pivots)
        .selectExpr(
            "xxhash64(region, part) AS portion",
            "region",
            "is_pivot",
            "marks",
            *_MEMBER_COLUMNS,
        )
        .repartition("portion")
        .sortWithinPartitions("portion")
        .mapInArrow(
            partial(voronoi.route_members, percent=percent),
            """region long, doc_id long, copies long, load long,
               cell long, is_guest boolean, is_core boolean""",
        )
    )


def _split_into_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each region into parts, with one tile per part and one per pair of parts.

    Members sharing a region's most frequent mark need not be compared, so their parts share no tile.
    """
    top_marks = members.select("region", explode("marks").alias("mark")).groupBy(
        "region"
    )
    top_marks = materialize_for_join(
        top_marks.agg(mode("mark", deterministic=True).alias("mark"))
    )
    members = members.join(top_marks, "region", "left").withColumn(
        "is_passive", expr("array_contains(marks, mark) IS TRUE")
    )
    part_counts = [
        expr(
            f"least(count_if({condition}), ceil(2 * sum(if({condition}, load, 0)) / {TASK_LOAD})) {name}"
        )
        for name, condition in (("active", "NOT is_passive"), ("passive", "is_passive"))
    ]
    own_part_sql = "if(is_passive, active + pmod(xxhash64(doc_id), passive), pmod(xxhash64(doc_id), active))"
    other_parts_sql = "sequence(0, active + if(is_passive, 0, passive) - 1)"
    return (
        members.join(
            materialize_for_join(members.groupBy("region").agg(*part_counts)), "region"
        )
        .where("active > 0")
        .selectExpr(
            "*", f"{own_part_sql} AS own", f"explode({other_parts_sql}) AS other"
        )
        .selectExpr(
            *_MEMBER_COLUMNS,
            "xxhash64(region, least(own, other), greatest(own, other)) AS region",
            _append_mark_sql("own != other", "'part', own"),
        )
    )


def _append_mark_sql(condition: str, name: str) -> str:
    return f"if({condition}, array_append(marks, xxhash64({name})), marks) AS marks"


def _compute_fingerprints(batches: Batches, width: int) -> Batches:
    for batch in slice_batches(batches):
        shingles = shingle_sets(batch["text"], width)
        rehashed = RaggedArray(mix64(shingles.values), shingles.bounds)
        columns = [batch["doc_id"], shingles.sizes, shingles.sums(), rehashed.sums()]
        yield pa.record_batch(columns, ["doc_id", *_FINGERPRINT_COLUMNS])


def _pack_shingle_sets(batches: Batches, width: int) -> Batches:
    for batch in slice_batches(batches):
        shingles = shingle_sets(batch["text"], width)
        yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles.pack()})
