"""Partition candidate vectors into blocks of bounded size.

Each search row is a vector with a unique ``row`` key and up to two roles. A *probe* searches for matches and has a
``probe_id``; a *member* can be returned as a match and has a ``match_id``. In a self-join a row has both roles.

A *visit* assigns a row to a ``cell``, within which every probe must be compared with every member. Cells can be any
size, so they are split or packed into *blocks* that fit in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    ceil,
    col,
    concat,
    count,
    explode,
    floor,
    lit,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from mirepoix.operators.skew import hash_bucket, prepare_lookup_table_with_metrics
from mirepoix.session import estimate_task_count
from mirepoix.similarity.packs import reduce_meetings, materialize_packs

# Approximate maximum vector entries on each side of a block. The limit is higher when rows go to many blocks.
CELL_ENTRIES = 400_000
HOME_ENTRIES = 4_000_000
# Fixed overhead per row, measured in entries, regardless of vector length.
_ROW_ENTRIES = 32
# Cells with fewer rows are packed into blocks of about this size to amortize the per-block overhead.
PACK_ROWS = 512
# Target number of rows per task, across all of its blocks.
_TASK_ROWS = 200_000


def union_probes_and_members(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Combine probe and member vectors into the rows of a search between two tables."""

    def add_row_key(vectors: DataFrame, id_col: str) -> DataFrame:
        key = concat(lit(id_col[0]), col("id").cast("string"))
        return vectors.withColumn("row", key).withColumnRenamed("id", id_col)

    return add_row_key(probes, "probe_id").unionByName(
        add_row_key(members, "match_id"), allowMissingColumns=True
    )


def visits(rows_with_cell: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the routing columns, plus ``extra_cols``, from rows that have a ``cell``."""
    return rows_with_cell.select(
        "row",
        "cell",
        col("probe_id").isNotNull().alias("is_probe"),
        col("match_id").isNotNull().alias("is_member"),
        (size("weights") + _ROW_ENTRIES).alias("entries"),
        *extra_cols,
    )


def compute_cell_sizes(assignments: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``rows``, member ``parts``, probe ``lanes`` and ``name`` for each cell that has a probe-member pair.

    Near-duplicates share many cells, so ``name`` is derived from two min-hashes of a cell's rows. Cells with nearly the
    same rows then map to the same blocks, where each pair is scored only once.
    """

    def count_splits(role_col: str) -> Column:
        return ceil(F.sum(when(col(role_col), col("entries"))) / CELL_ENTRIES)

    sizes = assignments.groupBy("cell", *extra_cols).agg(
        count("*").alias("rows"),
        count_splits("is_member").alias("parts"),
        count_splits("is_probe").alias("lanes"),
        xxhash64(F.min(F.hash("row")), F.max(F.hash("row"))).alias("name"),
    )
    return sizes.filter((col("rows") > 1) & (col("parts") > 0) & (col("lanes") > 0))


def _is_small_cell() -> Column:
    return (col("rows") < PACK_ROWS) & (col("parts") * col("lanes") == 1)


def estimate_replicated_rows() -> Column:
    """Estimate the total number of rows across all blocks of a cell."""
    return col("rows") * (col("parts") + col("lanes") - 1)


def _partition_round_robin(placed: DataFrame, num_partitions: int) -> DataFrame:
    """Assign blocks to partitions round-robin. With only a few large blocks, hash partitioning would cause skew."""
    return placed.drop("row").repartitionById(num_partitions, "block")


def _attach_vectors(rows: DataFrame, routes: DataFrame) -> DataFrame:
    """Join vectors to the key-only ``routes``, once per ``block``, keeping the ids of the row's roles in that block."""
    block_roles = routes.repartition("row").groupBy("row", "block")
    block_roles = block_roles.agg(
        bool_or("is_probe").alias("is_probe"), bool_or("is_member").alias("is_member")
    )
    id_columns = {
        "probe_id": when(col("is_probe"), col("probe_id")),
        "match_id": when(col("is_member"), col("match_id")),
    }
    return (
        rows.join(block_roles, "row")
        .withColumns(id_columns)
        .drop("is_probe", "is_member")
    )


@dataclass(frozen=True)
class CellLayout:
    """Cell assignments (``visits``) and cell ``sizes``, with the maximum blocks per cell and pack and task counts."""

    visits: DataFrame
    sizes: DataFrame
    most_blocks: int
    packs: int
    tasks: int

    @classmethod
    def measure(cls, assignments: DataFrame) -> CellLayout:
        sizes, max_blocks, small_cell_rows, replicated_rows = (
            prepare_lookup_table_with_metrics(
                compute_cell_sizes(assignments),
                F.max(col("parts") * col("lanes")),
                F.sum(when(_is_small_cell(), col("rows"))),
                F.sum(estimate_replicated_rows()),
            )
        )
        num_tasks = estimate_task_count(
            assignments.sparkSession, replicated_rows or 0, _TASK_ROWS
        )
        return cls(
            assignments,
            sizes,
            max_blocks or 0,
            (small_cell_rows or 0) // PACK_ROWS + 1,
            num_tasks,
        )

    def place(self, rows: DataFrame) -> DataFrame:
        """Assign rows to blocks, splitting large cells into a ``parts`` by ``lanes`` grid and packing small ones."""
        parts = col("parts")
        lanes = col("lanes")
        tile = col("tile")
        part = hash_bucket("row", parts)
        lane = hash_bucket("row", lanes)
        tiles = array_union(
            when(
                col("is_member"), sequence(part * lanes, (part + 1) * lanes - 1)
            ).otherwise(array()),
            when(col("is_probe"), sequence(lane, parts * lanes - 1, lanes)).otherwise(
                array()
            ),
        )
        tile_block = (F.hash("name", parts, lanes) + tile) % 2**31
        routes = (
            self.visits.join(self.sizes, "cell")
            .withColumn("tile", explode(tiles))
            .select(
                "row",
                when(_is_small_cell(), hash_bucket("name", self.packs))
                .otherwise(tile_block)
                .cast("int")
                .alias("block"),
                (col("is_probe") & (tile % lanes == lane)).alias("is_probe"),
                (col("is_member") & (floor(tile / lanes) == part)).alias("is_member"),
            )
        )
        return _partition_round_robin(_attach_vectors(rows, routes), self.tasks)


def reduce_by_home(
    rows: DataFrame, reduce_block: Callable[[pa.Table], pa.Table], schema: StructType
) -> DataFrame:
    """Apply ``reduce_block`` to the blocks of a self-join whose vectors are too long to replicate to every cell.

    Each row is materialized once, in its home bucket. Each pair of buckets forms a block, with one side as probes and
    the other as members, so matches must be read in both directions. Probe-only rows go to separate buckets, which are
    never paired with each other.
    """
    is_member = col("match_id").isNotNull()
    entry_counts = dict(rows.groupBy(is_member).agg(F.sum(size("weights"))).collect())
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    member_buckets = max(
        math.isqrt(2 * parallelism), math.ceil(entry_counts.get(True, 0) / HOME_ENTRIES)
    )
    probe_buckets = math.ceil(entry_counts.get(False, 0) / HOME_ENTRIES)
    bucket = when(is_member, hash_bucket("row", member_buckets)).otherwise(
        member_buckets + hash_bucket("row", max(probe_buckets, 1))
    )
    packs = materialize_packs(rows, bucket, member_buckets + probe_buckets)

    def nullify_column(table: pa.Table, col_name: str) -> pa.Table:
        return table.drop_columns(col_name).append_column(
            col_name, pa.nulls(len(table), table[col_name].type)
        )

    def reduce_bucket_pair(left: pa.Table, right: pa.Table) -> pa.Table:
        if left["pack"][0] == right["pack"][0]:
            return reduce_block(left)
        sides = [nullify_column(left, "probe_id"), nullify_column(right, "match_id")]
        return reduce_block(pa.concat_tables(sides, promote_options="default"))

    return reduce_meetings(
        packs,
        packs,
        reduce_bucket_pair,
        schema,
        f"left_pack <= right_pack AND left_pack < {member_buckets}",
    )


def reduce_blocks(
    placed: DataFrame, reduce_block: Callable[[pa.Table], pa.Table], schema: StructType
) -> DataFrame:
    """Apply ``reduce_block`` to the rows of each block."""
    return placed.groupBy("block").applyInArrow(reduce_block, schema.toNullable())
