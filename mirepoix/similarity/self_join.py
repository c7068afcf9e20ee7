"""Exact cosine similarity self-join, using a symmetric prefix index that scores each pair once.

Two vectors that reach a score threshold share a term in both of their prefixes, which hold their rarest terms (Bayardo,
Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007). Prefix terms are routed as scalar postings to *cells*
(candidate buckets), and cells are assigned to tasks. A vector is sent to a task once, however many of its cells that
task holds. Each task returns a few rows per vector rather than all matching pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, min_by, shiftright

from mirepoix.operators.ranking import add_running_offset, top_k
from mirepoix.operators.skew import prepare_lookup_table
from mirepoix.scratch import materialize_with_metrics
from mirepoix.session import estimate_task_count
from mirepoix.similarity import blocks, prefix_filter
from mirepoix.similarity.cell_pairs import CellPairSearch
from mirepoix.similarity.kernel import SearchMetrics
from mirepoix.similarity.search import (
    SCORE_TOLERANCE,
    match_sort_order,
    score_wide_vectors,
)
from mirepoix.similarity.vectors import COSINE

# Target number of vector entries across a task's cells. A single large cell may exceed it.
ENTRIES_PER_TASK = 4_000_000
# Splitting a posting list into parts that are joined pairwise replicates its vectors once per part, so a list is split
# only if it does not fit in one task. Its parts are then made smaller, since a task must hold two of them.
ENTRIES_PER_PART = 16_000_000
_EXTRA_PARTS = 1.5
# Number of downstream tasks fed by each task that joins vectors to their cell assignments.
_SUPPLIED_TASKS = 4
# Fixed overhead per vector, measured in entries.
_ROW_ENTRIES = 32
# Running load totals are computed within buckets of terms whose hashes differ only in this many low bits.
_SECTION_BITS = 54


def find_nearest_neighbors(
    vectors: DataFrame, k: int, floor: float, metrics: SearchMetrics
) -> DataFrame:
    """Return each search vector's ``k`` nearest neighbors with a cosine similarity of at least ``floor``.

    The result has ``probe_id``, ``match_rank``, ``match_id``, the match's ``tie`` and ``similarity``. Ties are broken
    by the lowest ``tie``, then the lowest id.
    """
    if k < 1:
        raise ValueError("At least one match must be asked for.")
    self_join = _SelfJoin.of(vectors, floor, k + 1, metrics)
    matches = self_join.reduce(
        lambda pair_search: pair_search.best(k), "tie", "0D AS similarity"
    )
    top_matches = prepare_lookup_table(
        top_k(matches, "probe_id", match_sort_order(), k, "match_rank")
    )
    duplicate_matches = (
        self_join.stand_ins()
        .toDF("copy_id", "probe_id")
        .join(top_matches, "probe_id")
        .drop("probe_id")
    )
    return top_matches.unionByName(
        duplicate_matches.withColumnRenamed("copy_id", "probe_id")
    )


def build_similarity_edges(
    vectors: DataFrame, floor: float, metrics: SearchMetrics
) -> DataFrame:
    """Return sparse ``probe_id`` to ``match_id`` edges that form the same clusters as all pairs reaching ``floor``."""
    self_join = _SelfJoin.of(vectors, floor, 2, metrics)
    edges = prepare_lookup_table(self_join.reduce(CellPairSearch.links))
    connected_ids = edges.select(
        explode(array(*edges.columns)).alias("match_id")
    ).distinct()
    return edges.union(
        self_join.stand_ins()
        .join(prepare_lookup_table(connected_ids), "match_id", "left_semi")
        .select(edges.columns)
    )


@dataclass(frozen=True)
class _SelfJoin:
    """A self-join over the first few of each set of identical vectors; the last is the ``stand_in`` for the rest."""

    vectors: DataFrame
    has_wide: bool
    floor: float
    work: SearchMetrics

    @classmethod
    def of(
        cls, vectors: DataFrame, floor: float, copies: int, metrics: SearchMetrics
    ) -> _SelfJoin:
        hash_columns = "terms, weights, round(mass, 9), if(wide, id, null)"
        fingerprinted = vectors.selectExpr(
            "*",
            f"struct(xxhash64({hash_columns}), xxhash64(1, {hash_columns})) AS fingerprint",
        )
        fingerprinted = prefix_filter.add_prefix_length(
            fingerprinted, lit(max(floor - SCORE_TOLERANCE, 0) ** 2)
        )
        fingerprinted, has_wide = materialize_with_metrics(
            fingerprinted, expr("count_if(wide) > 0")
        )
        retained = top_k(
            fingerprinted.select("fingerprint", "tie", "id"),
            "fingerprint",
            ["tie", "id"],
            copies,
            "copy_no",
        )
        last_retained = prepare_lookup_table(
            retained.filter(f"copy_no = {copies}").selectExpr(
                "fingerprint", "struct(tie, id) AS last"
            )
        )
        representative_expr = "if(struct(tie, id) > last, last.id, null) AS stand_in"
        with_representatives = fingerprinted.join(
            last_retained, "fingerprint", "left"
        ).selectExpr("* EXCEPT (fingerprint, last)", representative_expr)
        return cls(with_representatives, has_wide, floor, metrics)

    def stand_ins(self) -> DataFrame:
        return self.vectors.filter("stand_in IS NOT NULL").selectExpr(
            "id AS probe_id", "stand_in AS match_id"
        )

    def reduce(
        self, reduce_pairs: Callable[[CellPairSearch], pa.Table], *columns: str
    ) -> DataFrame:
        """Return ``probe_id``, ``match_id`` and extra ``columns`` from each task and from the few wide-vector pairs."""
        floor = self.floor
        metrics = self.work
        members = self.vectors.filter("stand_in IS NULL")
        schema = members.selectExpr(
            "id AS probe_id", "id AS match_id", *columns
        ).schema.toNullable()
        task_groups = _assign_to_tasks(members.filter("NOT wide")).groupBy("task")
        matches = task_groups.applyInArrow(
            lambda rows: reduce_pairs(CellPairSearch(rows, floor, metrics)), schema
        )
        if not self.has_wide:
            return matches
        wide_matches = score_wide_vectors(
            blocks.union_probes_and_members(members.drop("tie"), members).withColumn(
                "floor", lit(floor)
            ),
            COSINE,
        )
        return matches.union(
            wide_matches.filter("probe_id != match_id").select(schema.names)
        )


def _assign_to_tasks(vectors: DataFrame) -> DataFrame:
    """Replicate each vector to every ``task`` that needs it, with its cell assignments in ``visits``.

    An assignment has a ``cell``, a ``side`` and the term's position ``place``. A cell that joins two parts has sides 1
    and 2. All members of any other cell have side 0.

    Cells are range-partitioned by cumulative load, so no task exceeds its share by more than one cell. The cells of one
    term are adjacent, and those assigned to the same task need only one copy of their vectors.
    """
    postings = vectors.selectExpr(
        "id",
        f"size(terms) + {_ROW_ENTRIES} AS entries",
        "posexplode(slice(terms, 1, leading)) AS (place, term)",
    )
    posting_lists = postings.groupBy("term").agg(
        expr(
            "struct(count(*) AS count, bit_xor(xxhash64(id)), bit_xor(xxhash64(1, id))) AS members"
        ),
        *(F.sum(name).alias(name) for name in ("entries", "place")),
    )
    # Deduplicate posting lists with identical members: only the earliest can hold a pair's first shared term.
    shared_lists = posting_lists.filter("members.count > 1")
    unique_lists = shared_lists.groupBy("members", "entries").agg(
        min_by("term", "place").alias("term")
    )
    parts_expr = f"if(entries > {ENTRIES_PER_PART}, ceil({_EXTRA_PARTS}D * entries / {ENTRIES_PER_PART}), 1) AS parts"
    list_sizes = unique_lists.selectExpr("term", "entries", parts_expr)
    list_sizes, total_entries = materialize_with_metrics(
        list_sizes, expr("coalesce(sum(entries * parts), 0)")
    )
    num_tasks = estimate_task_count(
        vectors.sparkSession, total_entries, ENTRIES_PER_TASK
    )
    term_bucket = shiftright("term", _SECTION_BITS)
    load = col("entries") * col("parts")
    list_offsets = add_running_offset(
        list_sizes.withColumn("line", lit(0)),
        "line",
        term_bucket,
        "term",
        load,
        "start",
    ).drop("line")

    cell_assignments = (
        postings.drop("entries")
        .join(prepare_lookup_table(list_offsets), "term")
        .selectExpr(
            "*",
            "pmod(xxhash64(id), parts) AS own",
            "explode(sequence(0, parts - 1)) AS other",
        )
        .selectExpr("*", "least(own, other) AS low", "greatest(own, other) AS high")
        .selectExpr(
            "id",
            "place",
            "xxhash64(term, low, high) AS cell",
            "tinyint(CASE WHEN own = other THEN 0 WHEN own < other THEN 1 ELSE 2 END) AS side",
            f"int((start + (high * high + 2 * low) * (entries div parts)) div {total_entries // num_tasks + 1}) AS task",
        )
    )
    num_join_partitions = estimate_task_count(
        vectors.sparkSession, total_entries, _SUPPLIED_TASKS * ENTRIES_PER_TASK
    )
    task_assignments = cell_assignments.repartition(num_join_partitions, "id").groupBy(
        "id", "task"
    )
    task_assignments = task_assignments.agg(
        expr("collect_list(struct(cell, side, place)) AS visits")
    )
    payloads = vectors.select("id", "tie", "mass", "terms", "weights").repartition(
        num_join_partitions, "id"
    )
    return payloads.join(task_assignments, "id").repartitionById(num_tasks, "task")
