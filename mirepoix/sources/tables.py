"""Load input tables stored as ``<base_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mirepoix.sources.files import total_bytes

_BYTES_PER_CORE = 16 << 20


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def load_repartitioned(
    spark: SparkSession, base_dir: str, name: str, *partition_cols: str
) -> DataFrame:
    """Load a table with enough partitions for expensive per-row processing.

    A table too small to give every core an input split is repartitioned by ``partition_cols``. Larger tables are not
    shuffled.
    """
    df = load_table(spark, base_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    if total_bytes(spark, table_path(base_dir, name)) < num_cores * _BYTES_PER_CORE:
        return df.repartition(num_cores, *partition_cols)
    return df
