"""Per-group and global ranking."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    named_struct,
    row_number,
    shiftright,
    sort_array,
)

from mirepoix.scratch import materialize

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_ID_BITS = 33


def top_k(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task sends at most ``k`` rows for a hot key.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k)


def collect_ordered_list(order_by: Column | str, item: Column | str) -> Column:
    """Return an aggregate expression that collects a group's items into an array sorted by ``order_by``."""
    return sort_array(
        collect_list(named_struct(lit("order"), order_by, lit("item"), item))
    )["item"]


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number without a single-partition sort.

    Rows are range-partitioned by ``order_by``, numbered within each partition and offset by the sizes of the preceding
    partitions. Only the partition sizes are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _ROW_ID_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    local_index = col("_place").bitwiseAND((1 << _ROW_ID_BITS) - 1)
    return indexed_df.withColumn(
        output_col, lit(list(offsets))[partition_id] + local_index
    ).drop("_place")


def add_running_offset(
    df: DataFrame,
    group_col: str,
    bucket: Column,
    order_by: str,
    size: Column,
    output_col: str,
) -> DataFrame:
    """Add an exclusive running sum of ``size`` per group, without shuffling a whole group to one task.

    ``bucket`` must split ``order_by`` into ascending ranges of bounded length. Rows are summed within each bucket,
    so the group-wide window processes only one total per bucket.
    """
    bucketed_df = df.withColumns({"_section": bucket, "_size": size})

    def sum_preceding(partition_cols: Sequence[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum("_size").over(window), lit(0))

    bucket_offsets = (
        bucketed_df.groupBy(group_col, "_section")
        .agg(F.sum("_size").alias("_size"))
        .select(
            group_col,
            "_section",
            sum_preceding([group_col], "_section").alias("_start"),
        )
        .filter(col("_start") > 0)
    )
    return (
        bucketed_df.withColumn(
            output_col, sum_preceding([group_col, "_section"], order_by)
        )
        .join(bucket_offsets, [group_col, "_section"], "left")
        .withColumn(output_col, col(output_col) + coalesce("_start", lit(0)))
        .drop("_section", "_size", "_start")
    )
