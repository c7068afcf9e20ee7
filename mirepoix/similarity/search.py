"""Exact similarity search within one table, supporting long vectors, non-cosine measures and excluded pairs.

Candidate vectors (members) have a ``tie`` column; ties are broken by the lowest ``tie``, then the lowest id. A search
never emits all pairs within a group of similar records: each block returns only the top few matches per probe.
Identical vectors are first deduplicated down to the few that can win a tie-break.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from mirepoix.operators.ranking import top_k
from mirepoix.operators.skew import prepare_lookup_table
from mirepoix.scratch import materialize_with_metrics
from mirepoix.similarity import blocks, kernel, prefix_filter
from mirepoix.similarity.kernel import Tile
from mirepoix.similarity.vectors import COSINE, SimilarityMeasure, explode_vectors

# Above this mean prefix length, vectors are not replicated once per prefix term.
MAX_MEAN_PREFIX_LENGTH = 32
# Filters accept scores this far below a threshold, since they may reach it when rounded to the reported precision.
SCORE_TOLERANCE = 1e-4


def _cosine_tiles(block: pa.Table, floor: float, bidirectional: bool) -> Iterator[Tile]:
    """Yield tiles of cosines that may reach ``floor``. With ``bidirectional``, disjoint sides search each other."""
    vectors, (probes, members) = kernel.UnitVectors(
        block
    ), kernel.get_probe_and_member_rows(block)
    bidirectional = bidirectional and not np.isin(probes, members).any()
    for subsets in vectors.screen(probes, members, floor):
        for row_indices, column_indices, cosines in vectors.cosines(*subsets):
            yield row_indices, column_indices, cosines
            if bidirectional:
                yield column_indices, row_indices, cosines.T


def _candidate_tiles(
    block: pa.Table,
    floors: np.ndarray,
    measure: SimilarityMeasure,
    bidirectional: bool = False,
) -> Iterator[Tile]:
    """Yield score tiles for probes and members that may reach a probe's threshold; pairs sharing no term score -1."""
    mass = block["mass"].to_numpy()
    for probes, members, cosines in _cosine_tiles(
        block, measure.least_cosine(floors.min()) - SCORE_TOLERANCE, bidirectional
    ):
        is_candidate = cosines > np.maximum(
            measure.least_cosine(floors[probes, None]) - SCORE_TOLERANCE, 0
        )
        rows = np.flatnonzero(is_candidate.any(axis=1))
        if len(rows):
            columns = np.flatnonzero(is_candidate[rows].any(axis=0))
            probes = probes[rows]
            members = members[columns]
            cosines = cosines[:, columns][rows]
            scores = measure.from_cosine(cosines, mass[probes, None], mass[members])
            yield probes, members, np.where(cosines > 0, scores, -1)


def score_wide_vectors(rows: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Score the few pairs that involve a wide vector by joining on term, keeping those that reach the threshold."""

    def explode_side(role: str) -> DataFrame:
        columns = [
            col(name).alias(f"{role}_{name}")
            for name in ("mass", "tie", "floor", "wide")
        ]
        entries = explode_vectors(
            rows.filter(col(f"{role}_id").isNotNull()), f"{role}_id", *columns
        )
        return entries.withColumnRenamed("weight", f"{role}_weight")

    probes = explode_side("probe")
    members = explode_side("match")
    shared_terms = (
        probes.filter("probe_wide")
        .join(members, "term")
        .unionByName(
            probes.filter(~col("probe_wide")).join(members.filter("match_wide"), "term")
        )
    )
    return (
        shared_terms.groupBy(
            "probe_id",
            "probe_mass",
            "probe_tie",
            "probe_floor",
            "match_id",
            "match_mass",
            "match_tie",
        )
        .agg(
            F.sum(col("probe_weight") * col("match_weight")).alias("dot"),
            count("*").alias("shared"),
        )
        .withColumn(
            "similarity",
            measure.from_dot(col("dot"), col("probe_mass"), col("match_mass")),
        )
        .filter(col("similarity") >= col("probe_floor"))
        .select(
            "probe_id",
            "probe_tie",
            "match_id",
            col("match_tie").alias("tie"),
            "similarity",
            "shared",
        )
    )


def match_sort_order() -> list[Column | str]:
    return [desc("similarity"), "tie", "match_id"]


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Merge per-block results into the top ``k`` per probe, deduplicating pairs found in several blocks."""
    unique_pairs = matches.repartition("probe_id").groupBy(
        "probe_id", "match_id", "tie"
    )
    unique_pairs = unique_pairs.agg(F.max("similarity").alias("similarity"))
    return top_k(unique_pairs, "probe_id", match_sort_order(), k, "match_rank")


def top_k_per_block(
    block_rows: DataFrame,
    k: int,
    score_tiles: Callable[[pa.Table, np.ndarray], Iterator[Tile]],
    reduce_blocks: Callable[..., DataFrame] = blocks.reduce_blocks,
) -> DataFrame:
    """Return, for each probe in each block, the top ``k`` members that reach its ``floor``.

    ``score_tiles`` scores a block. It also receives each row's score threshold, which rises as matches are found.
    """
    probe_id_col, match_id_col = (
        ("id", "id") if "id" in block_rows.columns else ("probe_id", "match_id")
    )

    def reduce_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("tie", "ascending"), (match_id_col, "ascending")])
        floors = block["floor"].to_numpy().copy()
        best_rows = np.zeros((len(block), k), int)
        best_scores = np.full((len(block), k), -np.inf)
        for probes, members, scores in score_tiles(block, floors):
            columns, best_scores[probes] = kernel.top_k_columns(
                np.hstack([best_scores[probes], scores]), k
            )
            previous_rows = np.take_along_axis(
                best_rows[probes], columns.clip(max=k - 1), axis=1
            )
            best_rows[probes] = np.where(
                columns < k, previous_rows, members[(columns - k).clip(min=0)]
            )
            floors[probes] = np.maximum(floors[probes], best_scores[probes, -1])
        match_indices = np.nonzero(best_scores >= floors[:, None])
        match_columns = (
            block.select([match_id_col, "tie"]).take(best_rows[match_indices]).columns
        )
        return pa.table(
            [
                block[probe_id_col].take(match_indices[0]),
                *match_columns,
                best_scores[match_indices],
            ],
            names=schema.names,
        )

    schema = block_rows.select(
        "probe_id", "match_id", "tie", lit(0.0).alias("similarity")
    ).schema
    return reduce_blocks(block_rows, reduce_block, schema)


@dataclass(frozen=True)
class _SearchPlan:
    """The inputs of a search: all ``rows``, and the non-wide rows ``placed`` in blocks.

    If ``mutual`` is set, ``placed`` has no block assignments yet and is partitioned by ``blocks.reduce_by_home``.
    """

    rows: DataFrame
    placed: DataFrame
    has_wide: bool
    measure: SimilarityMeasure = COSINE
    mutual: bool = False

    def best(
        self,
        k: int,
        filter_pairs: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
        get_excluded_indices: (
            Callable[[pa.Table, np.ndarray, np.ndarray], object] | None
        ) = None,
    ) -> DataFrame:
        """Return the top ``k`` matches per probe, skipping excluded pairs.

        ``filter_pairs`` filters the pairs that involve a wide vector. For all other pairs, ``get_excluded_indices``
        takes a block sorted by ``tie`` and its probe and member row indices, and returns an index of scores to ignore.
        """
        measure, bidirectional = self.measure, self.mutual

        def score_allowed_tiles(block: pa.Table, floors: np.ndarray) -> Iterator[Tile]:
            for probes, members, scores in _candidate_tiles(
                block, floors, measure, bidirectional
            ):
                if get_excluded_indices:
                    scores[get_excluded_indices(block, probes, members)] = -1
                yield probes, members, scores

        reduce_blocks = blocks.reduce_by_home if bidirectional else blocks.reduce_blocks
        matches = top_k_per_block(self.placed, k, score_allowed_tiles, reduce_blocks)
        if self.has_wide:
            wide_matches = top_k(
                filter_pairs(score_wide_vectors(self.rows, measure)),
                "probe_id",
                match_sort_order(),
                k,
                "match_rank",
            )
            matches = matches.unionByName(wide_matches.select(matches.columns))
        return rank_matches(matches, k)


def _add_score_threshold(
    vectors: DataFrame, floor: Column | float, measure: SimilarityMeasure = COSINE
) -> DataFrame:
    """Add the score threshold ``floor`` and the prefix length ``leading`` derived from it."""
    floor = lit(floor).cast("double")
    min_overlap = measure.overlap(greatest(floor - SCORE_TOLERANCE, lit(0.0)))
    return prefix_filter.add_prefix_length(vectors, min_overlap).withColumn(
        "floor", floor
    )


def _exclude_surplus_duplicates(rows: DataFrame, copies: int) -> DataFrame:
    """Among members with identical vectors, null out ``match_id`` for all but the first ``copies`` by tie and id."""
    hash_columns = ("terms", "weights", F.round("mass", 9))
    fingerprint = struct(xxhash64(*hash_columns), xxhash64(lit(1), *hash_columns))
    fingerprinted = rows.withColumns(
        {"fingerprint": fingerprint, "place": struct("tie", "match_id")}
    )
    members = fingerprinted.filter(col("match_id").isNotNull() & ~col("wide")).select(
        "fingerprint", "place"
    )
    first_surplus = top_k(
        members, "fingerprint", ["place"], copies + 1, "copy_no"
    ).filter(col("copy_no") > copies)
    cutoffs = prepare_lookup_table(
        first_surplus.select("fingerprint", col("place").alias("cutoff"))
    )
    is_retained = col("cutoff").isNull() | (col("place") < col("cutoff"))
    masked = fingerprinted.join(cutoffs, "fingerprint", "left").withColumn(
        "match_id", when(is_retained, col("match_id"))
    )
    return masked.select(rows.columns)


def _build_self_search(
    vectors: DataFrame, floor: float, measure: SimilarityMeasure, copies: int | None
) -> _SearchPlan:
    """Plan a search of vectors against themselves, keeping up to ``copies`` identical vectors as candidates."""
    rows = _add_score_threshold(vectors, floor, measure).withColumns(
        dict.fromkeys(("row", "probe_id", "match_id"), col("id"))
    )
    rows, has_wide, mean_prefix_length = materialize_with_metrics(
        rows, F.max("wide"), avg(when(~col("wide"), col("leading")))
    )
    rows = _exclude_surplus_duplicates(rows, copies) if copies else rows
    narrow_rows = rows.filter(~col("wide"))
    if (mean_prefix_length or 0) > MAX_MEAN_PREFIX_LENGTH:
        return _SearchPlan(
            rows, narrow_rows.filter(col("leading") > 0), has_wide, measure, mutual=True
        )
    return _SearchPlan(
        rows,
        prefix_filter.build_prefix_cells(narrow_rows).place(narrow_rows),
        has_wide,
        measure,
    )


def _exclude_self_matches(pairs: DataFrame) -> DataFrame:
    return pairs.filter(col("probe_id") != col("match_id"))


def near_duplicates(
    vectors: DataFrame, floor: float, k: int, measure: SimilarityMeasure = COSINE
) -> DataFrame:
    """Return each vector's ``k`` nearest neighbors with a similarity of at least ``floor``.

    The result has ``probe_id``, ``match_rank``, ``match_id``, the match's ``tie`` and ``similarity``.
    """
    return _build_self_search(vectors, floor, measure, copies=k + 1).best(
        k, _exclude_self_matches
    )


def find_top_matches_excluding(
    vectors: DataFrame, excluded_pairs: DataFrame, k: int
) -> DataFrame:
    """Return each vector's ``k`` nearest neighbors, skipping ``excluded_pairs`` of ``probe_id`` and ``match_id``."""

    def get_excluded_indices(
        block: pa.Table, probes: np.ndarray, members: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        excluded_ids = block["excluded"].take(probes).combine_chunks()
        columns = pc.index_in(excluded_ids.flatten(), block["id"].take(members))
        return (
            pc.list_parent_indices(excluded_ids).filter(columns.is_valid()).to_numpy(),
            columns.drop_null().to_numpy(),
        )

    def filter_pairs(pairs: DataFrame) -> DataFrame:
        return _exclude_self_matches(pairs).join(
            excluded_pairs, ["probe_id", "match_id"], "left_anti"
        )

    exclusions = excluded_pairs.groupBy(col("probe_id").alias("id")).agg(
        collect_list("match_id").alias("excluded")
    )
    return _build_self_search(
        vectors.join(exclusions, "id", "left"), 0.0, COSINE, copies=None
    ).best(k, filter_pairs, get_excluded_indices)


def find_best_earlier_match(vectors: DataFrame, floor: float) -> DataFrame:
    """Return each vector's best match that reaches ``floor`` and precedes it by tie and id."""
    is_earlier = struct("tie", "match_id") < struct("probe_tie", "probe_id")
    plan = _build_self_search(vectors, floor, COSINE, copies=1)
    return plan.best(
        1,
        lambda pairs: pairs.filter(is_earlier),
        lambda _, probes, members: members >= probes[:, None],
    )
