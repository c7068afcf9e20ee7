"""Join and partitioning helpers for skewed data, where one key may hold a large share of the rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from mirepoix.scratch import materialize_with_metrics
from mirepoix.session import estimate_task_count

BROADCAST_BYTES = 32 << 20
# A key is hot if it holds at least 1 / HOT_KEYS of the rows, so there are at most HOT_KEYS hot keys.
HOT_KEYS = 400_000
# Target number of narrow rows per sort or aggregation task when the row count is known.
ROWS_PER_TASK = 1_000_000


def _field_bytes(field: StructField) -> str:
    value_sql = "`" + field.name.replace("`", "``") + "`"
    if not isinstance(field.dataType, AtomicType):
        value_sql = f"to_json({value_sql})"
    elif not isinstance(field.dataType, StringType | BinaryType):
        return "8L"
    return f"(coalesce(octet_length({value_sql}), 0) + 16L)"


def _total_bytes(table: DataFrame) -> Column:
    return expr(f"coalesce(sum({' + '.join(map(_field_bytes, table.schema))}), 0)")


def _broadcast_within_limit(table: DataFrame, size: int) -> DataFrame:
    return broadcast(table) if size <= BROADCAST_BYTES else table


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or materialised table if its estimated size is within ``BROADCAST_BYTES``.

    Larger tables fall back to a shuffle join, where adaptive execution splits skewed partitions.
    """
    return _broadcast_within_limit(table, table.agg(_total_bytes(table)).first()[0])


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialise the lookup side of a join, estimate its size and add a broadcast hint if it is small.

    Adaptive execution cannot split skewed partitions in a join that reads directly from an aggregate, so materialising
    also helps when the table is too large to broadcast.
    """
    return prepare_lookup_table_with_metrics(df)[0]


def prepare_lookup_table_with_metrics(df: DataFrame, *aggregates: Column) -> tuple:
    """Return the result of :func:`prepare_lookup_table`, followed by the values of ``aggregates`` over it."""
    table, size, *metrics = materialize_with_metrics(df, _total_bytes(df), *aggregates)
    return _broadcast_within_limit(table, size), *metrics


def repartition_by_row_count(df: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition about ``count`` rows by ``keys`` for a join or aggregation, scaling partitions with the row count.

    With the session's fixed partition count, tasks would grow with the data. Input that fits in one wave of tasks
    (the default parallelism) is returned unchanged.
    """
    num_partitions = estimate_task_count(df.sparkSession, count, ROWS_PER_TASK)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def join_lookup(
    df: DataFrame, count: int, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join about ``count`` rows to ``lookup``, broadcasting it if small, otherwise repartitioning ``df`` as needed."""
    table, size = materialize_with_metrics(lookup, _total_bytes(lookup))
    if size <= BROADCAST_BYTES:
        return df.join(broadcast(table), keys, how)
    return repartition_by_row_count(df, count, *keys).join(table, keys, how)


@dataclass(frozen=True)
class FrequencyTable:
    """A two-column table of keys and their frequencies, for joining back to the source rows.

    If the full table is too large to broadcast, its ``hot`` keys are still broadcast. Most rows have a hot key and so
    avoid the shuffle, and the rows that are shuffled contain no hot keys.
    """

    table: DataFrame
    hot: DataFrame | None
    total: int

    @classmethod
    def of(cls, counts: DataFrame) -> FrequencyTable:
        count = col(counts.columns[1])
        table, size, total = materialize_with_metrics(
            counts, _total_bytes(counts), F.sum(count)
        )
        if size <= BROADCAST_BYTES or not total:
            return cls(broadcast(table), None, total or 0)
        return cls(
            table, prepare_lookup_table(table.filter(count >= total / HOT_KEYS)), total
        )

    def attach(self, df: DataFrame, key: str, count: str) -> DataFrame:
        """Add the frequency of each row's ``key`` as the column ``count``, defaulting to 0 for unknown keys."""
        table = self.table.toDF(key, count)
        if self.hot is None:
            return df.join(table, key, "left").fillna({count: 0})
        hot_keys = self.hot.toDF(key, count)
        cold_rows = (
            df.join(hot_keys, key, "left_anti")
            .join(table, key, "left")
            .fillna({count: 0})
        )
        return df.join(hot_keys, key).unionByName(cold_rows)


def hash_bucket(value: Column | str, num_buckets: Column | int) -> Column:
    """Hash a value to a bucket from 0 to ``num_buckets - 1``. The result is deterministic across task retries."""
    return pmod(xxhash64(value), lit(num_buckets)).cast("int")
