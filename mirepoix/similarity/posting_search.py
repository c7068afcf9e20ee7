"""Exact top-k cosine search over posting blocks, reading only the blocks that can affect the result.

A probe (query vector) is sent to a shard as one entry per term and matched with that shard's blocks for those terms.
Partial scores are accumulated rarest term first, until the remaining terms can raise only a few documents to the k-th
best score (Turtle and Flood, "Query Evaluation: Strategies and Optimizations", 1995). The remaining contribution is
bounded by the probe's and each document's norms over those terms, and only unpruned candidates are fully scored.

Each probe first searches a few seed shards that contain its rarest terms. Its k-th best score there becomes its score
threshold (``floor``), which determines the minimum weight a term needs to be the first term shared with a match. The
probe is routed to another shard only if a block's maximum weight reaches that minimum. A stored index applies this
filter during its scan.

A large batch needs nearly every block, and routing it would shuffle probes times shards. It scans all shards instead:
both sides are materialized as packs and searched in place, in waves of increasing size that carry each probe's
threshold forward. Probes that share a term process its posting list together; see
:mod:`mirepoix.similarity.batch_search`. A batch with several lanes (probe partitions) would prepare each shard once per
lane, so once thresholds are known it is partitioned by term instead; see :mod:`mirepoix.similarity.term_ranges`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    rank,
    sqrt,
)
from pyspark.sql.types import StructType

from mirepoix.operators.ranking import top_k
from mirepoix.operators.skew import (
    hash_bucket,
    prepare_lookup_table,
    prepare_lookup_table_with_metrics,
)
from mirepoix.scratch import materialize, materialize_with_metrics
from mirepoix.session import run_concurrently, estimate_task_count
from mirepoix.similarity import batch_search
from mirepoix.similarity.kernel import SearchMetrics, find_run_boundaries, spans
from mirepoix.similarity.packs import reduce_meetings, materialize_packs
from mirepoix.similarity.posting_blocks import SLOT_BITS, PostingBlocks
from mirepoix.similarity.search import SCORE_TOLERANCE, match_sort_order
from mirepoix.similarity.term_ranges import TermRanges
from mirepoix.similarity.vectors import round_scores

# Approximate maximum number of term entries per lane. Each task processes one shard and one lane of probes.
ENTRIES_PER_LANE = 1_000_000
# Lanes shrink down to this size when cores would otherwise be idle.
_LEAST_ENTRIES_PER_LANE = 4_000
_BLOCKS_PER_TASK = 10_000
# Batches with more entries than this scan all shards. Each wave multiplies the shards covered by ``_WAVE_GROWTH``.
MAX_ROUTED_ENTRIES = 50_000
_WAVE_GROWTH = 4
# Repartitioning a shard by term range costs about as much as preparing it for this many lanes.
_BREAK_EVEN_LANES = 2
# Full scoring is costly, so accumulate until a typical document can gain only this fraction of the threshold.
_TYPICAL_GAIN = 0.4
# Number of cut points at which each document's norm over the remaining, longer blocks is precomputed.
_NORM_LEVELS = 24
# Top candidates scored per requested match to estimate a missing threshold. Any sample gives a valid lower bound.
_WITNESSES = 4


@dataclass(frozen=True)
class ProbeBatch:
    """The materialized ``entries`` of ``count`` queries: ``size`` rows in total, of which ``short_size`` are short.

    Each entry has an indexed ``term`` with its ``term_count``, ``idf`` and normalized ``weight``. With terms ordered
    from rare to common, ``rest`` is the norm of the probe's remaining terms and ``rarer`` is the posting count of the
    preceding ones. ``short`` is true if the probe is eligible for batch search.
    """

    entries: DataFrame
    size: int
    short_size: int
    count: int

    @classmethod
    def of(cls, weighted_terms: DataFrame) -> ProbeBatch:
        probe_window = Window.partitionBy("id")
        rarity_window = probe_window.orderBy("df", "term")
        squared_weight = col("weight") * col("weight")
        total_mass = F.sum(squared_weight).over(probe_window)
        cumulative_mass = F.sum(squared_weight).over(rarity_window)
        entries = weighted_terms.select(
            col("id").alias("probe_id"),
            "term",
            "df",
            "term_count",
            "idf",
            (F.sum("term_count").over(probe_window) <= batch_search.MAX_TOKENS).alias(
                "short"
            ),
            (col("weight") / sqrt(total_mass)).alias("weight"),
            sqrt(greatest(1 - cumulative_mass / total_mass, lit(0))).alias("rest"),
            (F.sum("df").over(rarity_window) - col("df")).alias("rarer"),
        )
        count_exprs = F.count("*"), count_if("short"), count_if(col("rarer") == 0)
        return cls(*materialize_with_metrics(entries.filter("df > 0"), *count_exprs))


def best_matches(
    probes: ProbeBatch,
    index: PostingBlocks,
    k: int,
    floor: float,
    metrics: SearchMetrics,
) -> DataFrame:
    """Return each probe's top ``k`` documents by cosine, among those that share a term with it and reach ``floor``.

    The result has ``probe_id``, ``match_rank``, ``match_id``, the match's ``tie``, ``similarity`` and the number of
    ``shared`` terms. Ties are broken by the lowest ``tie``, then the lowest id.
    """
    if k < 1:
        raise ValueError("At least one match must be asked for.")
    if probes.size > MAX_ROUTED_ENTRIES:
        return _resolve_and_rank_matches(
            _search_all_shards(probes, index, k, floor, metrics), index, k
        )
    num_lanes = _lane_count(probes.entries, probes.size, index.shards)
    entries = probes.entries.withColumns(
        {"lane": hash_bucket("probe_id", num_lanes), "floor": lit(float(floor))}
    )

    def search(routed_entries: DataFrame) -> DataFrame:
        return _search_shards(routed_entries, index, num_lanes, k, metrics)

    if index.shards <= k:
        return _resolve_and_rank_matches(
            search(
                entries.withColumn("shard", explode(lit(list(range(index.shards)))))
            ),
            index,
            k,
        )
    seed_shards = materialize(_select_seed_shards(entries, index, k))
    seed_matches = materialize(search(entries.join(seed_shards, "probe_id")))
    entries = materialize(_raise_score_thresholds(entries, seed_matches, k))
    remaining_shards = materialize(
        _select_candidate_shards(entries, index).join(
            seed_shards, seed_shards.columns, "left_anti"
        )
    )
    return _resolve_and_rank_matches(
        seed_matches.union(search(entries.join(remaining_shards, "probe_id"))), index, k
    )


def _lane_count(entries: DataFrame, size: int, num_shards: int) -> int:
    cores_per_shard = math.ceil(
        entries.sparkSession.sparkContext.defaultParallelism / num_shards
    )
    return max(
        size // ENTRIES_PER_LANE + 1,
        min(size // _LEAST_ENTRIES_PER_LANE, cores_per_shard),
    )


def _match_schema(entries: DataFrame) -> StructType:
    return entries.selectExpr(
        "probe_id", "0L AS number", "0D AS similarity", "0L AS shared"
    ).schema.toNullable()


def _raise_score_thresholds(
    entries: DataFrame, matches: DataFrame, k: int
) -> DataFrame:
    """Raise each entry's ``floor`` to its probe's k-th best score in ``matches``, if that is higher."""
    kth_matches = top_k(matches, "probe_id", [desc("similarity")], k, "place").filter(
        f"place = {k}"
    )
    joined = entries.join(
        kth_matches.select("probe_id", "similarity"), "probe_id", "left"
    )
    return joined.withColumn("floor", greatest("floor", "similarity")).drop(
        "similarity"
    )


def _prune_by_score(matches: DataFrame, k: int) -> DataFrame:
    """Keep each probe's top ``k`` matches by score, including ties."""
    score_rank = rank().over(Window.partitionBy("probe_id").orderBy(desc("similarity")))
    return matches.withColumn("place", score_rank).filter(f"place <= {k}").drop("place")


def _search_all_shards(
    probes: ProbeBatch,
    index: PostingBlocks,
    k: int,
    floor: float,
    metrics: SearchMetrics,
) -> DataFrame:
    """Return a superset of each probe's top ``k`` matches, identified by document ``number``.

    Each block is searched in one wave, while each entry takes part in every wave.
    """
    entries = probes.entries.drop("df", "rest", "rarer").withColumn(
        "floor", lit(float(floor))
    )
    query_terms = prepare_lookup_table(entries.select("term").distinct())
    schema = _match_schema(entries)
    blocks = (
        index.blocks_for_waves(query_terms)
        if index.shards > _WAVE_GROWTH
        else index.blocks_for(query_terms)
    )
    blocks = blocks.select("term", "shard", "slots", "term_counts", "weights")

    def filter_blocks(shards: range) -> DataFrame:
        return blocks.filter(col("shard").between(shards[0], shards[-1]))

    def search(shard: pa.Table, lane: pa.Table) -> pa.Table:
        matches = batch_search.search_shard(shard, lane, k, metrics)
        long_entries = lane.filter(pc.invert(lane["short"]))
        return (
            pa.concat_tables(
                [matches, _ShardIndex(shard, k, metrics).search(long_entries)]
            )
            if len(long_entries)
            else matches
        )

    def search_by_shard(wave_entries: DataFrame, size: int, shards: range) -> DataFrame:
        num_lanes = _lane_count(wave_entries, size, len(shards))
        wave_blocks = (
            filter_blocks(shards)
            .drop("term_counts")
            .join(query_terms, "term", "left_semi")
        )
        packed_sides = run_concurrently(
            entries.sparkSession,
            lambda: materialize_packs(
                wave_blocks, col("shard") - shards.start, len(shards)
            ),
            lambda: materialize_packs(
                wave_entries, hash_bucket("probe_id", num_lanes), num_lanes
            ),
        )
        return reduce_meetings(*packed_sides, search, schema)

    term_ranges = None
    if (
        probes.short_size > _BREAK_EVEN_LANES * ENTRIES_PER_LANE
        and index.shards > _WAVE_GROWTH
    ):
        term_ranges = TermRanges.plan(
            probes.entries.filter("short"), probes.count, index.documents
        )

    def search_next_wave(wave_entries: DataFrame, shards: range) -> DataFrame:
        if term_ranges is None:
            return search_by_shard(wave_entries, probes.size, shards)
        num_lanes = _lane_count(wave_entries, probes.short_size, 1)
        long_size = probes.size - probes.short_size
        short_entries = wave_entries.filter("short")
        wave_blocks = filter_blocks(shards)
        matches = term_ranges.search(
            short_entries,
            num_lanes,
            ENTRIES_PER_LANE,
            wave_blocks,
            shards,
            index.shards,
            k,
            floor,
            metrics,
            schema,
        )
        return (
            matches.union(
                search_by_shard(wave_entries.filter("NOT short"), long_size, shards)
            )
            if long_size
            else matches
        )

    all_shards = range(index.shards)
    num_searched = _WAVE_GROWTH
    matches = search_by_shard(entries, probes.size, all_shards[:num_searched])
    while num_searched < index.shards:
        matches = materialize(_prune_by_score(matches, k))
        matches = matches.union(
            search_next_wave(
                _raise_score_thresholds(entries, matches, k),
                all_shards[num_searched : num_searched * _WAVE_GROWTH],
            )
        )
        num_searched *= _WAVE_GROWTH
    return matches


def _join_block_max_weights(entries: DataFrame, index: PostingBlocks) -> DataFrame:
    """Join each entry to the ``shard`` and ``max_weight`` of its term's blocks that reach the ``needed`` weight."""
    min_weights = prepare_lookup_table(
        entries.groupBy("term", "lane").agg(F.min("needed").alias("needed"))
    )
    max_weights = (
        index.blocks_for(min_weights)
        .select("term", "shard", "max_weight")
        .join(min_weights, "term")
    )
    max_weights = max_weights.filter("max_weight >= needed").drop("needed")
    return entries.join(max_weights, ["term", "lane"]).filter("max_weight >= needed")


def _select_seed_shards(entries: DataFrame, index: PostingBlocks, k: int) -> DataFrame:
    """Select up to ``k`` shards per probe in which its rarest terms have the highest weights."""
    rare_term_blocks = _join_block_max_weights(
        entries.filter(f"rarer < {k}").withColumn("needed", lit(0.0)), index
    )
    top_blocks = top_k(
        rare_term_blocks, "probe_id", ["rarer", desc("max_weight"), "shard"], k, "place"
    )
    return top_blocks.select("probe_id", "shard").distinct()


def _select_candidate_shards(entries: DataFrame, index: PostingBlocks) -> DataFrame:
    """Select the shards in which each probe may reach its score threshold.

    A document whose first shared term has the weight sin(a) scores at most ``weight * sin(a) + rest * cos(a)``.
    """
    threshold_ratio = f"(floor - {SCORE_TOLERANCE}) / hypot(weight, rest)"
    min_weight = expr(
        f"sin(greatest(atan2(weight, rest) - acos(greatest({threshold_ratio}, 0)), 0))"
    )
    prefix_entries = entries.filter(f"{threshold_ratio} <= 1").withColumn(
        "needed", min_weight
    )
    return (
        _join_block_max_weights(prefix_entries, index)
        .select("probe_id", "shard")
        .distinct()
    )


def _search_shards(
    routed_entries: DataFrame,
    index: PostingBlocks,
    num_lanes: int,
    k: int,
    metrics: SearchMetrics,
) -> DataFrame:
    """Return each probe's top ``k`` matches in every shard it is routed to, identified by document ``number``."""
    block_keys, block_count = prepare_lookup_table_with_metrics(
        routed_entries.select("term", "shard", "lane").distinct(), F.count("*")
    )
    blocks = index.blocks_for(block_keys).select("term", "shard", "slots", "weights")
    entries = routed_entries.select(
        "shard", "lane", "probe_id", "floor", "term", "weight"
    )
    # Assign groups round-robin: with only a few large groups, hash partitioning would skew the load across tasks.
    num_tasks = min(
        index.shards * num_lanes,
        estimate_task_count(routed_entries.sparkSession, block_count, _BLOCKS_PER_TASK),
    )
    task_id = expr(f"int((bigint(shard) * {num_lanes} + lane) % {num_tasks})")
    combined = entries.unionByName(
        blocks.join(block_keys, ["term", "shard"]), allowMissingColumns=True
    )
    groups = (
        combined.withColumn("task", task_id)
        .repartitionById(num_tasks, "task")
        .groupBy("task", "shard", "lane")
    )

    def search(rows: pa.Table) -> pa.Table:
        is_block = rows["slots"].is_valid()
        return _ShardIndex(rows.filter(is_block), k, metrics).search(
            rows.filter(pc.invert(is_block))
        )

    return groups.applyInArrow(search, _match_schema(entries))


def _resolve_and_rank_matches(
    matches: DataFrame, index: PostingBlocks, k: int
) -> DataFrame:
    """Rank each probe's top ``k`` matches, looking up ids and tie-breakers only after pruning by score."""
    candidates = prepare_lookup_table(_prune_by_score(matches, k))
    resolved = candidates.join(
        index.documents_for(candidates).selectExpr("number", "id AS match_id", "tie"),
        "number",
    )
    return top_k(
        resolved.drop("number"), "probe_id", match_sort_order(), k, "match_rank"
    )


class _ShardIndex:
    """In-memory inverted and forward indexes over one shard's requested blocks, ordered shortest block first."""

    def __init__(self, blocks: pa.Table, k: int, metrics: SearchMetrics) -> None:
        blocks = blocks.take(pc.sort_indices(pc.list_value_length(blocks["slots"])))
        self.terms = blocks["term"]
        self.k = k
        self.work = metrics
        self.first_number = (pc.max(blocks["shard"]).as_py() or 0) << SLOT_BITS
        slots, weights = (
            pc.list_flatten(blocks[name]).to_numpy() for name in ("slots", "weights")
        )
        slots = slots.astype(np.intp)
        lengths = pc.list_value_length(blocks["slots"]).to_numpy()
        starts = np.cumsum(lengths) - lengths
        self.slots = slots
        self.weights = weights.astype(np.float32)
        self.bounds = [*starts.tolist(), len(slots)]

        self.sizes = np.bincount(slots, minlength=1)
        self.ends, num_slots = np.cumsum(self.sizes), len(self.sizes)
        document_order = np.sort((slots << SLOT_BITS) + np.arange(len(slots))) & (
            (1 << SLOT_BITS) - 1
        )
        self.held_blocks = np.arange(len(blocks), dtype=np.int32).repeat(lengths)[
            document_order
        ]
        self.held_weights = weights[document_order]

        # Row n of ``norms`` holds each document's norm over the blocks at level n and above.
        self.levels = starts * _NORM_LEVELS // max(len(slots), 1)
        self.norms = np.zeros((_NORM_LEVELS, num_slots), np.float32)
        squared_norms = np.zeros(num_slots)
        for low, high in reversed(list(pairwise(find_run_boundaries(self.levels)))):
            level_slice = slice(self.bounds[low], self.bounds[high])
            squared_norms += np.bincount(
                slots[level_slice], weights[level_slice] ** 2, num_slots
            )
            self.norms[self.levels[low]] = np.sqrt(squared_norms)
        self.typical = self.norms.sum(axis=1) / np.count_nonzero(
            self.norms, axis=1
        ).clip(min=1)
        self.sums, self.most = np.zeros((2, num_slots), np.float32)
        self.probe = np.zeros(len(blocks))

    def search(self, entries: pa.Table) -> pa.Table:
        entries = entries.append_column(
            "block", pc.index_in(entries["term"], self.terms).cast(pa.int64())
        )
        entries = entries.filter(entries["block"].is_valid())
        entries = entries.sort_by([("probe_id", "ascending"), ("block", "ascending")])
        blocks, weights, floors = (
            entries[name].to_numpy() for name in ("block", "weight", "floor")
        )
        probe_bounds = find_run_boundaries(
            pc.rank(entries["probe_id"], tiebreaker="dense").to_numpy()
        )
        results = [np.empty((4, 0), np.int64)]
        for start, stop in pairwise(probe_bounds.tolist()):
            self.probe[blocks[start:stop]] = weights[start:stop]
            slots, scores = self._best(
                blocks[start:stop], weights[start:stop], float(floors[start])
            )
            if len(slots):
                products, offsets = self._products(slots)
                shared_counts = np.add.reduceat(products > 0, offsets, dtype=np.int64)
                results.append(
                    (
                        np.full(len(slots), start),
                        self.first_number + slots,
                        scores,
                        shared_counts,
                    )
                )
            self.probe[blocks[start:stop]] = 0
        probe_rows, document_numbers, scores, shared_counts = map(
            np.concatenate, zip(*results)
        )
        columns = (
            entries["probe_id"].take(probe_rows),
            document_numbers,
            scores.astype(float),
            shared_counts,
        )
        return pa.table(
            list(columns), names=["probe_id", "number", "similarity", "shared"]
        )

    def _best(
        self, blocks: np.ndarray, weights: np.ndarray, floor: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots and scores of one probe's top matches. Bounds use single precision, scores double."""
        suffix_norms = np.sqrt(np.cumsum(weights[::-1] ** 2))[::-1]
        levels = self.levels[blocks]
        typical_gains = suffix_norms * self.typical[levels]
        num_accumulated = 0
        threshold = floor
        self.sums.fill(0)
        if floor <= 0:
            num_accumulated = np.count_nonzero(
                typical_gains >= _TYPICAL_GAIN * typical_gains[0]
            )
            self._add(blocks[:num_accumulated], weights[:num_accumulated])
            threshold = self._witnessed_bar()
        stop = max(
            num_accumulated,
            np.count_nonzero(typical_gains >= _TYPICAL_GAIN * threshold),
        )
        self._add(blocks[num_accumulated:stop], weights[num_accumulated:stop])

        upper_bounds = self.sums
        if stop < len(blocks):
            upper_bounds = np.multiply(
                self.norms[levels[stop]], float(suffix_norms[stop]), out=self.most
            )
            upper_bounds += self.sums
        slots = (
            upper_bounds
            > max(threshold - 2 * SCORE_TOLERANCE - len(blocks) * 2.0**-23, 0)
        ).nonzero()[0]
        self.work.met.add(int(np.count_nonzero(self.sums.view(np.int32))))
        scores = round_scores(self._score(slots))
        top_indices = (scores >= max(floor, threshold - SCORE_TOLERANCE)).nonzero()[0]
        top_indices = top_indices[
            np.argsort(-scores[top_indices], kind="stable")[: self.k]
        ]
        return slots[top_indices], scores[top_indices]

    def _add(self, blocks: np.ndarray, weights: np.ndarray) -> None:
        for block, weight in zip(blocks.tolist(), weights.tolist()):
            start = self.bounds[block]
            stop = self.bounds[block + 1]
            np.add.at(
                self.sums, self.slots[start:stop], weight * self.weights[start:stop]
            )

    def _witnessed_bar(self) -> float:
        """Return the k-th best full score among the current top candidates, or 0 if there are fewer than k."""
        sample_size = _WITNESSES * self.k
        slots = (self.sums > self.sums.max() / 2).nonzero()[0]
        if len(slots) < sample_size:
            slots = (self.sums > 0).nonzero()[0]
        if len(slots) > sample_size:
            slots = slots[
                np.argpartition(self.sums[slots], -sample_size)[-sample_size:]
            ]
        return (
            float(np.sort(self._score(slots))[-self.k]) if len(slots) >= self.k else 0.0
        )

    def _products(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the given documents' posting weights times the probe's weights, and each document's start offset."""
        sizes = self.sizes[slots]
        posting_indices = spans(self.ends[slots], sizes)
        return (
            self.probe.take(self.held_blocks.take(posting_indices))
            * self.held_weights.take(posting_indices),
            sizes.cumsum() - sizes,
        )

    def _score(self, slots: np.ndarray) -> np.ndarray:
        self.work.scored.add(len(slots))
        return np.add.reduceat(*self._products(slots))
