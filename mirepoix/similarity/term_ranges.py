"""Exact search for very large batches, partitioned by term so that shards are not prepared again per probe partition.

All terms are given a global order, which is split into *ranges* of equal load. For each range in which a vector has a
term, it emits its *suffix*: its entries from that range onward. The range containing the first term shared by a probe
and a document therefore sees all their shared terms. Later ranges see only some of them, so the pair's maximum score
is its exact score.

Suffixes are shuffled as compressed *chunks*, one per range and shard or probe partition. A posting list too long for
one range is split across several by shard, and its probes are replicated to all of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, least, lit, shiftright
from pyspark.sql.types import StructType

from mirepoix.operators.ranking import add_global_row_number, add_running_offset
from mirepoix.operators.skew import hash_bucket, prepare_lookup_table
from mirepoix.scratch import materialize, materialize_with_metrics
from mirepoix.session import estimate_task_count
from mirepoix.similarity.batch_search import (
    BatchSearch,
    Vectors,
    positions_within_runs,
    build_probe_table,
    stable_argsort,
)
from mirepoix.similarity.kernel import SearchMetrics, find_run_boundaries, spans
from mirepoix.similarity.packs import from_bytes, to_bytes
from mirepoix.similarity.posting_blocks import SLOT_BITS

# Approximate upper bound on the total number of document suffix entries in one range.
ENTRIES_PER_RANGE = 6_000_000
# Total suffix size is quadratic in document length, so this strategy does not pay off above this replication factor.
MAX_MEAN_COPIES = 64
_SECTION_BITS = 14
_PARCEL = "range int, last_term bigint, size bigint, content binary"


@dataclass(frozen=True)
class TermRanges:
    """A batch's query ``terms``, each with its ``rank`` and the cumulative ``load`` fraction at its start and stop."""

    terms: DataFrame
    load: float

    @classmethod
    def plan(
        cls, entries: DataFrame, probe_count: int, documents: DataFrame
    ) -> TermRanges | None:
        """Rank the terms in the ``entries`` of short probes. Return None if the ``documents`` are too long."""
        aggregates = (
            count("*").alias("asking"),
            F.max("idf").alias("idf"),
            expr("avg(weight * weight) AS mass"),
        )
        term_stats = entries.groupBy("term", "df").agg(*aggregates)
        term_stats, term_count, posting_count = materialize_with_metrics(
            term_stats, count("*"), F.sum("df")
        )
        length = least(coalesce("token_count", lit(0)), lit(term_count)).cast("double")
        document_count, replication = documents.agg(
            count("*"), F.sum(length * length) / F.sum(length) / 2
        ).first()
        if replication > MAX_MEAN_COPIES:
            return None
        # Rank first the terms that reduce the remaining squared norms the most per candidate pair they generate.
        cost = expr(f"-mass * ({document_count} / df + {probe_count} / asking)")
        ranked = add_global_row_number(
            term_stats.withColumns({"cost": cost, "batch": lit(0)}),
            ["cost", "term"],
            "rank",
        )
        with_offsets = add_running_offset(
            ranked,
            "batch",
            shiftright("rank", _SECTION_BITS),
            "rank",
            col("df"),
            "before",
        )

        def load_fraction(offset: Column) -> Column:
            """Estimate the cumulative load fraction at a posting offset, assuming suffixes shrink linearly."""
            progress = offset / posting_count
            return progress * (1 + replication * (2 - progress)) / (1 + replication)

        start = load_fraction(col("before")).alias("start")
        stop = load_fraction(col("before") + col("df")).alias("stop")
        return cls(
            prepare_lookup_table(
                with_offsets.select("term", "idf", "rank", start, stop)
            ),
            posting_count * (1 + replication),
        )

    def search(
        self,
        probe_entries: DataFrame,
        num_partitions: int,
        partition_size: int,
        blocks: DataFrame,
        shards: range,
        total_shards: int,
        k: int,
        floor: float,
        metrics: SearchMetrics,
        schema: StructType,
    ) -> DataFrame:
        """Search the blocks of ``shards`` for a superset of each probe's top ``k`` matches scoring at least ``floor``.

        Matches are identified by document ``number``. A task holds one range of documents and about
        ``partition_size`` of the probe entries routed to that range.
        """
        spark = probe_entries.sparkSession
        num_ranges = estimate_task_count(
            spark, math.ceil(self.load * len(shards) / total_shards), ENTRIES_PER_RANGE
        )
        first, last = (
            least(F.floor(col(name) * num_ranges), lit(num_ranges - 1))
            for name in ("start", "stop")
        )
        shard_index = col("shard") - shards.start
        shard_range = F.floor(
            (
                col("start")
                + (col("stop") - col("start")) * (shard_index + 0.5) / len(shards)
            )
            * num_ranges
        )

        def build_chunks(
            df: DataFrame,
            range_cols: dict[str, Column],
            part_id: Column,
            num_parts: int,
            pack_fn: Callable,
        ) -> DataFrame:
            assigned = (
                df.join(self.terms, "term")
                .withColumns({**range_cols, "part": part_id})
                .drop("term", "start", "stop")
            )
            return (
                assigned.repartitionById(num_parts, "part")
                .groupBy("part")
                .applyInArrow(pack_fn, _PARCEL)
            )

        doc_chunks = build_chunks(
            blocks,
            {"range": least(shard_range, last)},
            shard_index,
            len(shards),
            lambda shard: _cut_shard(shard, k, floor),
        )
        probe_bucket = hash_bucket("probe_id", num_partitions)
        probe_chunks = build_chunks(
            probe_entries.drop("idf"),
            {"first": first, "last": last},
            probe_bucket,
            num_partitions,
            _build_probe_suffixes,
        )
        running_window = (
            Window.partitionBy("range")
            .orderBy("size")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        sub_batch = F.floor(
            (F.sum("size").over(running_window) - col("size")) / partition_size
        ).cast("int")
        probe_chunks = materialize(
            probe_chunks.repartition(num_partitions, "range").withColumn(
                "turn", sub_batch
            )
        )
        doc_chunks = doc_chunks.join(
            prepare_lookup_table(probe_chunks.select("range", "turn").distinct()),
            "range",
        )
        all_chunks = probe_chunks.withColumnRenamed("content", "probes").unionByName(
            doc_chunks.withColumnRenamed("content", "documents"),
            allowMissingColumns=True,
        )
        num_tasks = estimate_task_count(spark, num_ranges, 2)
        partitioned = all_chunks.withColumn(
            "task", (col("range") + col("turn")) % num_tasks
        ).repartitionById(num_tasks, "task")
        matches = partitioned.groupBy("task", "range", "turn").applyInArrow(
            lambda chunks: _search_range(chunks, k, metrics), schema
        )
        max_aggregates = (F.max(name).alias(name) for name in ("similarity", "shared"))
        return (
            matches.repartition(num_partitions, "probe_id")
            .groupBy("probe_id", "number")
            .agg(*max_aggregates)
        )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def _pack_vector_suffixes(
    vectors: Vectors,
    metadata: pa.Table,
    values: Mapping[str, np.ndarray],
    ranges: np.ndarray,
    emit_mask: np.ndarray,
) -> pa.Table:
    """Pack the suffixes starting at the entries in ``emit_mask`` into one chunk per range.

    Each suffix is stored as its vector's ``metadata`` row plus list columns of ``values``. The two rows of ``ranges``
    hold each entry's first and last range. A vector is emitted at most once per range.
    """
    first_ranges, last_ranges = ranges
    previous_ranges = np.where(
        np.diff(vectors.owners, prepend=-1) == 0, np.roll(last_ranges, 1), -1
    )
    copy_counts = (
        last_ranges - np.maximum(first_ranges - 1, previous_ranges)
    ) * emit_mask
    range_ids = spans(last_ranges + 1, copy_counts)
    order = stable_argsort(range_ids)
    starts = np.arange(len(copy_counts)).repeat(copy_counts)[order]
    range_ids = range_ids[order]
    last_terms = np.zeros(last_ranges.max() + 1, np.int64)
    np.maximum.at(last_terms, first_ranges, vectors.terms)
    values, bounds, sizes, payloads = (
        {"terms": _downcast(vectors.terms), **values},
        find_run_boundaries(range_ids),
        [],
        [],
    )
    for low, high in pairwise(bounds.tolist()):
        rows = vectors.owners.take(starts[low:high])
        ends = vectors.ends.take(rows)
        lengths = ends - starts[low:high]
        entry_indices, offsets = spans(ends, lengths), pa.array(
            np.concatenate([[0], lengths.cumsum()]), pa.int32()
        )
        list_columns = (
            pa.ListArray.from_arrays(offsets, column.take(entry_indices))
            for column in values.values()
        )
        payloads.append(
            to_bytes(
                pa.table(
                    [*metadata.take(rows).columns, *list_columns],
                    [*metadata.column_names, *values],
                )
            )
        )
        sizes.append(len(entry_indices))
    range_ids = range_ids[bounds[:-1]].astype(np.int32)
    columns = (
        range_ids,
        np.maximum.accumulate(last_terms)[range_ids],
        np.array(sizes, np.int64),
    )
    return pa.table(
        [*columns, pa.array(payloads, pa.binary())],
        ["range", "last_term", "size", "content"],
    )


def _build_probe_suffixes(entries: pa.Table) -> pa.Table:
    """Build the chunks for one probe partition, pruning suffixes that cannot reach their probe's score threshold."""
    probe_table, rows = build_probe_table(entries)
    probes, order = Vectors.of(
        rows, entries["rank"].to_numpy(), entries["weight"].to_numpy()
    )
    counts, idfs, *ranges = (
        entries[name].to_numpy()[order]
        for name in ("term_count", "idf", "first", "last")
    )
    values = {"counts": _downcast(counts), "idfs": idfs}
    return _pack_vector_suffixes(
        probes,
        probe_table,
        values,
        np.array(ranges),
        probes.opening(probe_table["floor"].to_numpy()),
    )


def _surplus_duplicate_mask(documents: Vectors, k: int) -> np.ndarray:
    """Flag documents preceded by at least ``k`` identical vectors, which always outrank them in the tie-break."""
    fingerprints = np.bincount(
        documents.owners, documents.weights * np.sqrt(documents.terms + 0.5)
    )
    order = np.argsort(fingerprints, kind="stable")
    candidates = (
        np.flatnonzero(
            (np.diff(fingerprints[order]) == 0) & (np.diff(documents.sizes[order]) == 0)
        )
        + 1
    )
    current = documents.entries(order[candidates])
    previous = documents.entries(order[candidates - 1])
    differs = documents.terms[current] != documents.terms[previous]
    differs |= documents.weights[current] != documents.weights[previous]
    is_group_start = np.ones(len(order), bool)
    is_group_start[candidates] = False
    is_group_start[candidates.repeat(documents.sizes[order[candidates]])[differs]] = (
        True
    )
    is_surplus = np.empty(len(order), bool)
    is_surplus[order] = positions_within_runs(is_group_start.cumsum()) >= k
    return is_surplus


def _cut_shard(blocks: pa.Table, k: int, floor: float) -> pa.Table:
    """Build the chunks for one shard's documents. Suffixes with a norm below ``floor`` cannot match and are pruned."""
    slots, counts, weights = (
        pc.list_flatten(blocks[name]).to_numpy()
        for name in ("slots", "term_counts", "weights")
    )
    block_sizes = pc.list_value_length(blocks["slots"]).to_numpy()
    documents, order = Vectors.of(
        slots, blocks["rank"].to_numpy().repeat(block_sizes), weights
    )
    ranges = blocks["range"].to_numpy().astype(np.int32).repeat(block_sizes)[order]
    norms = np.ones(len(documents.sizes))
    norms[slots] = counts * blocks["idf"].to_numpy().repeat(block_sizes) / weights
    metadata = pa.table(
        {
            "number": (blocks["shard"][0].as_py() << SLOT_BITS) + np.arange(len(norms)),
            "norm": norms,
        }
    )
    emit_mask = ~_surplus_duplicate_mask(documents, k).repeat(documents.sizes)
    if floor > 0:
        emit_mask &= documents.opening(np.full(len(norms), floor))
    return _pack_vector_suffixes(
        documents,
        metadata,
        {"counts": _downcast(counts)[order]},
        np.array([ranges, ranges]),
        emit_mask,
    )


def _search_range(chunks: pa.Table, k: int, metrics: SearchMetrics) -> pa.Table:
    """Return the top matches between the probe and document suffixes in one range."""
    probe_suffixes, doc_suffixes = (
        [*map(from_bytes, chunks[side].drop_null())] for side in ("probes", "documents")
    )
    if not doc_suffixes:
        return pa.table({})
    doc_suffixes.sort(key=lambda chunk: chunk["number"][0].as_py())
    probe_suffixes, doc_suffixes = (
        pa.concat_tables(side, promote_options="permissive")
        for side in (probe_suffixes, doc_suffixes)
    )

    def flatten(suffixes: pa.Table, name: str) -> np.ndarray:
        return pc.list_flatten(suffixes[name]).to_numpy()

    def build_vectors(
        suffixes: pa.Table, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray
    ) -> Vectors:
        weights = idfs.take(terms)
        weights *= counts
        weights /= suffixes["norm"].to_numpy().repeat(sizes)
        return Vectors(sizes, terms, weights)

    ranks, first_indices, terms = np.unique(
        flatten(probe_suffixes, "terms"), return_index=True, return_inverse=True
    )
    idfs = flatten(probe_suffixes, "idfs")[first_indices]
    probes = build_vectors(
        probe_suffixes,
        pc.list_value_length(probe_suffixes["terms"]).to_numpy(),
        terms,
        flatten(probe_suffixes, "counts"),
    )
    terms = pc.index_in(pc.list_flatten(doc_suffixes["terms"]), pa.array(ranks))
    lengths = pc.list_value_length(doc_suffixes["terms"]).to_numpy()
    is_probe_term = terms.is_valid().to_numpy()
    sizes = np.add.reduceat(is_probe_term, lengths.cumsum() - lengths, dtype=np.int32)
    documents = build_vectors(
        doc_suffixes,
        sizes,
        terms.drop_null().to_numpy(),
        flatten(doc_suffixes, "counts")[is_probe_term],
    )
    num_leading_terms = int(
        ranks.astype(np.int64).searchsorted(
            pc.max(chunks["last_term"]).as_py(), "right"
        )
    )
    return BatchSearch(
        documents,
        doc_suffixes["number"].to_numpy(),
        probes,
        probe_suffixes,
        idfs,
        num_leading_terms,
        k,
        metrics,
    ).best()
