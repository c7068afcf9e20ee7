"""DataFrame helpers shared by the operators."""

from __future__ import annotations

import math
import pickle
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    from_json,
    lit,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    octet_length,
    struct,
    to_json,
    unhex,
)

from mirepoix.operators.ranking import add_global_row_number
from mirepoix.operators.skew import prepare_lookup_table
from mirepoix.scratch import materialize


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by '' and invalid UTF-8 by the Unicode replacement character."""
    return make_valid_utf8(coalesce(F.col(column).cast("string"), lit(""))).alias(
        column
    )


def row_fingerprint(*cols: Column | str) -> Column:
    """Return a non-null 16-byte hash of the columns, to identify rows whose ids may be null or duplicated."""
    columns = (F.col(col) if isinstance(col, str) else col for col in cols)
    return unhex(
        md5(to_json(struct(*(col.alias(str(i)) for i, col in enumerate(columns)))))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on the shared ``keys`` columns, treating null keys as equal."""
    right_aliases = {key: unique_column_name(left, f"right_{key}") for key in keys}
    condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


class _PickleByValue:
    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_code[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a bounded-size object with its class definitions, so executors don't need the package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def estimate_group_count(
    spark: SparkSession, total_size: int, max_group_size: int
) -> int:
    """Return how many groups to split ``total_size`` into so that each fits in memory, with at least two per core."""
    return max(
        math.ceil(total_size / max_group_size),
        2 * spark.sparkContext.defaultParallelism,
    )


def text_bytes(df: DataFrame, column: str = "text") -> int:
    return df.agg(F.sum(octet_length(column))).first()[0] or 0


def materialize_releasing(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and delete its shuffle files immediately instead of waiting for Spark's cleanup."""
    conf = df.sparkSession.conf
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = conf.get(conf_key)
    conf.set(conf_key, "true")
    try:
        # The setting only affects DataFrames created while it is enabled, hence the select("*").
        return materialize(df.select("*"))
    finally:
        conf.set(conf_key, previous_value)


def compute_partition_offsets(
    df: DataFrame, partition_col: str, size_col: str
) -> list[int]:
    """Return each partition's starting offset (the sum of ``size_col`` over earlier partitions), then the grand total.

    This is the first pass of a distributed prefix sum. It collects one value per partition to the driver.
    """
    totals = dict(df.groupBy(partition_col).agg(F.sum(size_col)).collect())
    return list(
        accumulate(
            (
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=-1) + 1)
            ),
            initial=0,
        )
    )


def long_array_literal(values: Sequence[int]) -> Column:
    """Build an ``array<bigint>`` literal, sent to the JVM as one JSON string regardless of its length."""
    return from_json(lit(str([int(value) for value in values])), "array<bigint>")


def add_group_positions(
    df: DataFrame, group_col: str, order_by: Sequence[str], section_rows: int = 1 << 16
) -> DataFrame:
    """Number narrow rows within each group without shuffling a whole group to a single task.

    Rows are sorted by ``group_col`` and ``order_by``, nulls first. Adds ``position`` (zero-based index in the group),
    ``group_size``, ``group_start`` (global row number of the group's first row) and ``section`` (index of the block of
    ``section_rows`` consecutive rows that contains the row).
    """
    # A unique tiebreaker lets the range partitioner split large runs of rows with equal sort keys.
    materialized_df = materialize_releasing(
        df.withColumn("serial", monotonically_increasing_id())
    )
    ranked_df = add_global_row_number(
        materialized_df, [group_col, *order_by, "serial"], "rank"
    ).drop("serial")
    ranked_df = ranked_df.withColumn("section", expr(f"(rank - 1) div {section_rows}"))
    group_window = Window.partitionBy(group_col)
    group_stats_df = ranked_df.groupBy(group_col, "section").agg(
        F.min(F.min("rank")).over(group_window).alias("group_start"),
        F.sum(count("*")).over(group_window).alias("group_size"),
    )
    joined_df = null_safe_join(
        ranked_df, prepare_lookup_table(group_stats_df), [group_col, "section"]
    )
    return joined_df.withColumn("position", F.col("rank") - F.col("group_start")).drop(
        "rank"
    )
