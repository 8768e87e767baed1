"""End-to-end entity resolution pipeline with lazily computed, cached stages."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import partial, wraps
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame

from onefold import rules as rule_tables
from onefold.graph.components import assign_clusters
from onefold.graph.edges import MatchGraph, candidates_with_clique_stars, spanning_edges
from onefold.operators import matching, outputs, review
from onefold.operators.changes import (
    apply_changes,
    get_upserted_rows,
    get_latest_changes,
)
from onefold.operators.current import MATCH_COLUMNS, current_records, get_current_rows
from onefold.operators.evidence import assign_bands, match_evidence
from onefold.operators.joins import broadcast_if_small, split_by_bloom_filter
from onefold.operators.normalize import (
    MERCHANT_CLEANING,
    CleaningRules,
    normalize,
    pack_digests,
    unpack_digests,
)
from onefold.operators.staging import stage_addresses, stage_records
from onefold.rules import DEFAULT_VERSION, MatchRules, SourceRanks, Thresholds, Weights
from onefold.scratch import COMPRESSION_CODEC, materialize, materialize_as_table
from onefold.session import run_concurrently
from onefold.sources.inputs import Inputs
from onefold.sources.schemas import RECORD_KEY
from onefold.vocabulary import AUTO_MATCH, STEWARD_REVIEW


def stage(compute: Callable[[Resolution], Any]) -> property:
    """Turn a method into a thread-safe cached property that is computed once per run."""

    @wraps(compute)
    def cached(run: Resolution) -> Any:
        with run._locks.setdefault(compute, Lock()):
            if compute not in run._results:
                run._results[compute] = compute(run)
            return run._results[compute]

    return property(cached)


@dataclass(frozen=True, eq=False)
class Resolution:
    """A single entity resolution run over the inputs at ``run_ts``, using one rule version.

    Stages with several downstream consumers are materialized, and each stage computes only what it
    needs. For example, clustering never enumerates the pairs within a clique.

    The evidence does enumerate them, so it grows quadratically with clique size. With
    ``every_exact_pair=False`` it contains only each member's match with the clique's minimum record
    ID; the other pairs follow transitively. Cases, clusters and golden records are unaffected.

    Set ``rank_version`` to try out weights and thresholds with another version's source priorities.
    """

    inputs: Inputs
    run_ts: datetime
    version: str = DEFAULT_VERSION
    cleaning: CleaningRules = MERCHANT_CLEANING
    every_exact_pair: bool = True
    rank_version: str | None = None
    _results: dict = field(default_factory=dict, init=False, repr=False)
    _locks: dict = field(default_factory=dict, init=False, repr=False)

    def __post_init__(self) -> None:
        if self.run_ts.tzinfo is None:
            raise ValueError("the run time needs a time zone")

    def after(self, changes: DataFrame, run_ts: datetime) -> Resolution:
        """Return an incremental run that applies ``changes`` to this run's records."""
        settings = (
            self.version,
            self.cleaning,
            self.every_exact_pair,
            self.rank_version,
        )
        return IncrementalResolution(
            self.inputs, run_ts, *settings, earlier=self, changes=changes
        )

    def need(self, *stages: str) -> list[Any]:
        """Compute the named stages concurrently and return their results."""
        return run_concurrently(*[partial(getattr, self, name) for name in stages])

    @property
    def run_date(self) -> date:
        """The run date in UTC."""
        return self.run_ts.astimezone(UTC).date()

    @stage
    def decisions(self) -> DataFrame:
        """The raw steward decisions."""
        return self.inputs["steward_decisions"]

    @stage
    def decisions_digest(self) -> str:
        """An order-independent checksum of :attr:`decisions`."""
        row_hash_expr = "CAST(xxhash64(to_json(struct(*))) AS decimal(20, 0))"
        return str(
            self.decisions.selectExpr(f"ifnull(sum({row_hash_expr}), 0)").first()[0]
        )

    @stage
    def weights(self) -> Weights:
        """The field weights. Raises if any weight is missing."""
        return rule_tables.field_weights(self.inputs["field_weights"], self.version)

    @stage
    def thresholds(self) -> Thresholds:
        """The band thresholds. Raises if any threshold is missing."""
        return rule_tables.get_band_thresholds(
            self.inputs["match_thresholds"], self.version
        )

    @stage
    def rules(self) -> MatchRules:
        """The match rules, combining the weights and thresholds."""
        return MatchRules(self.version, self.weights, self.thresholds)

    @stage
    def source_ranks(self) -> SourceRanks:
        """The source system priorities used to select a golden record's name."""
        version = self.rank_version or self.version
        return rule_tables.get_source_priorities(
            self.inputs["source_priority"], version
        )

    @stage
    def staged(self) -> tuple[DataFrame, DataFrame]:
        """The snapshot's staged records and addresses, one row per input row."""
        merchants, addresses = self.inputs.open("merchants", "merchant_addresses")
        return stage_records(merchants), stage_addresses(addresses)

    @stage
    def normalized(self) -> DataFrame:
        """All staged rows after normalization, including duplicates and rows with null keys."""
        return normalize(*self.staged, self.cleaning)

    @stage
    def rows(self) -> DataFrame:
        """The current raw values of each record."""
        return get_current_rows(*self.inputs.open("merchants", "merchant_addresses"))

    @stage
    def current(self) -> DataFrame:
        """One normalized row per record."""
        return current_records(self.rows, self.cleaning)

    @stage
    def records(self) -> DataFrame:
        """A materialized projection of :attr:`current` for matching and survivorship."""
        projected = self.current.selectExpr(*MATCH_COLUMNS, "record_ts", "address_ts")
        return materialize_as_table(projected, compression=COMPRESSION_CODEC)

    @stage
    def evidence(self) -> DataFrame:
        """All candidate pairs with their scores and bands."""
        records, _ = self.need("records", "rules")
        return self.evidence_for(records)

    def evidence_for(self, records: DataFrame) -> DataFrame:
        """Compute :attr:`evidence` from current records that are already stored elsewhere."""
        rules = self.rules
        if self.every_exact_pair or rules.thresholds.exact_band != AUTO_MATCH:
            packed_pairs = matching.candidate_pairs(
                pack_digests(records), rules.weights
            )
            scored_pairs = unpack_digests(packed_pairs, ("ein_hash_l", "ein_hash_r"))
        else:
            scored_pairs = candidates_with_clique_stars(records, rules.weights)
        return match_evidence(scored_pairs, rules, self.run_ts)

    @stage
    def pairs_under_review(self) -> DataFrame:
        """The candidate pairs that require steward review."""
        records, rules = self.need("records", "rules")
        if rules.thresholds.exact_band == STEWARD_REVIEW:
            scored_pairs = matching.candidate_pairs(records, rules.weights)
        else:
            scored_pairs = matching.fuzzy_pairs(records, rules.weights)
        return assign_bands(scored_pairs, rules.thresholds).where(
            f"band = '{STEWARD_REVIEW}'"
        )

    @stage
    def cases(self) -> DataFrame:
        """One open case per pair under review."""
        return review.review_cases(self.pairs_under_review)

    @stage
    def ledger(self) -> DataFrame:
        """The steward decisions that apply to current cases."""
        decided_cases = review.get_decided_cases(
            *self.need("decisions", "records", "rules")
        )
        return review.decision_ledger(self.decisions, decided_cases)

    @stage
    def graph(self) -> MatchGraph:
        """The match graph, with cliques represented as groups."""
        return MatchGraph.build(*self.need("records", "decisions", "rules"))

    @stage
    def packed_members(self) -> DataFrame:
        """:attr:`members` with digests packed as binary for shuffling."""
        edges = spanning_edges(*self.need("records", "decisions", "rules"))
        return assign_clusters(pack_digests(self.records), edges)

    @stage
    def members(self) -> DataFrame:
        """The records with their ``cluster_id``, for steps that scan all columns once."""
        return unpack_digests(self.packed_members)

    @stage
    def assignments(self) -> DataFrame:
        """The record keys and ``cluster_id`` of :attr:`members`, materialized for reuse."""
        return materialize(self.members.select("record_id", *RECORD_KEY, "cluster_id"))

    @stage
    def clusters(self) -> DataFrame:
        """The mapping from ``record_id`` to ``cluster_id``."""
        return self.assignments.select("record_id", "cluster_id")

    @stage
    def golden(self) -> DataFrame:
        """One golden record per cluster, with its golden key."""
        members, source_ranks = self.need("packed_members", "source_ranks")
        return unpack_digests(outputs.golden_records(members, source_ranks))

    @stage
    def leaders(self) -> DataFrame:
        """Each cluster's representative (minimum record ID), with the cluster's ``golden_key``."""
        return outputs.get_cluster_representatives(self.assignments)

    @stage
    def keys(self) -> DataFrame:
        """The mapping from ``cluster_id`` to ``golden_key``, consistent with :attr:`golden`."""
        return self.leaders.select("cluster_id", "golden_key")

    @stage
    def crosswalk(self) -> DataFrame:
        """The mapping from each source record to its golden key."""
        return outputs.build_crosswalk_from_representatives(
            self.leaders, self.assignments, self.run_date
        )

    @stage
    def dimension(self) -> DataFrame:
        """The golden records as a dimension table for downstream consumers."""
        return outputs.entity_dimension(self.golden, self.run_ts)


@dataclass(frozen=True, eq=False, kw_only=True)
class IncrementalResolution(Resolution):
    """A run that applies a batch from the change feed to the records of an ``earlier`` run."""

    earlier: Resolution
    changes: DataFrame

    @stage
    def rows(self) -> DataFrame:
        """The raw values of each record after applying the changes."""
        return apply_changes(self.earlier.rows, self.changes)

    @stage
    def staged(self) -> tuple[DataFrame, DataFrame]:
        """The staged records and addresses after the changes, each with one row per record."""
        return stage_records(self.rows), stage_addresses(self.rows)

    @stage
    def records(self) -> DataFrame:
        """The earlier run's records with the changes applied, renormalizing only changed records.

        For large tables, records that the Bloom filter proves unchanged are read from the earlier
        run's materialized table instead of being rewritten.
        """
        latest_changes = materialize(get_latest_changes(self.changes))
        maybe_changed, unaffected = split_by_bloom_filter(
            self.earlier.records, "record_id", latest_changes.select("record_id")
        )
        change_ops = broadcast_if_small(
            latest_changes.select("record_id", "op"), latest_changes.count()
        )
        unchanged = (
            maybe_changed.join(change_ops, "record_id", "left")
            .where("op IS NULL")
            .drop("op")
        )
        upserts = current_records(get_upserted_rows(latest_changes), self.cleaning)
        merged = unchanged.union(upserts.select(unchanged.columns))
        return materialize_as_table(merged, compression=COMPRESSION_CODEC).unionByName(
            unaffected
        )
