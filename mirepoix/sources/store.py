"""A versioned store of Parquet tables with atomic multi-table commits.

Every write goes to a new directory, called a part. A versioned manifest, published last, lists the parts of each table.
Commits are therefore atomic for readers, and a failed or interrupted job leaves the previous version readable. Nothing
is overwritten or deleted. A store supports one writer at a time.

Keyed tables are merge-on-read. The latest row for a key wins, except in delta parts, which increment the column named
by ``adds``. Delta parts always come last: they are resolved into totals before any other kind of part is appended.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from mirepoix.operators.skew import broadcast_if_small, prepare_lookup_table
from mirepoix.scratch import materialize_with_metrics, scratch_path
from mirepoix.sources import files

# Compact this many parts of one tier into one part of the next, so streaming writes don't accumulate small parts.
PARTS_PER_TIER = 8
# Push down up to this many lookup keys to the Parquet reader, so it can skip pages that contain none of them.
MAX_PUSHED_KEYS = 500
_PART_NAME = re.compile("([0-9]{8})-[0-9a-f]{32}")


class Snapshot:
    """A view of a store's tables at one version, along with the properties committed with them."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int,
        tables: dict,
        properties: dict,
    ) -> None:
        self.spark = spark
        self.root = root
        self.version = version
        self.tables = tables
        self.properties = properties

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally semi-joined with ``matching`` on all of that DataFrame's columns.

        For upserted tables, match on key columns only, because the filter is applied before row versions are merged.
        ``matching`` is evaluated twice, so it should be stored or materialized.
        """
        if name not in self:
            raise LookupError(f"The store at {self.root} has no table '{name}'.")
        return self._read_parts(self.tables[name], self.tables[name]["parts"], matching)

    def _read_parts(
        self, metadata: dict, parts: list[dict], matching: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        keys = metadata["keys"]
        paths = [
            part["path"] if ":" in part["path"] else f"{self.root}/{part['path']}"
            for part in parts
        ]
        reader = self.spark.read.schema(schema)
        part_dfs = [
            reader.parquet(path).withColumn("_part", lit(index))
            for index, path in enumerate(paths)
        ]
        df = reduce(DataFrame.unionByName, part_dfs)
        if matching is not None:
            df = df.filter(_build_pushdown_filter(matching)).join(
                matching, matching.columns, "left_semi"
            )
        if keys and len(parts) > 1:
            merge_exprs = [
                _merge_column_versions(field, parts).alias(field.name)
                for field in df.schema
                if field.name not in keys
            ]
            df = df.groupBy(*keys).agg(*merge_exprs)
        return df.select(*schema.names)


def _merge_column_versions(field: StructField, parts: list[dict]) -> Column:
    """Build a per-key aggregate that returns a column's latest value plus any subsequent deltas."""
    delta_indices = [
        index for index, part in enumerate(parts) if part.get("adds") == field.name
    ]
    if not delta_indices:
        return max_by(field.name, "_part")
    if len(delta_indices) == len(parts):
        return F.sum(field.name).cast(field.dataType)
    is_delta = col("_part") >= delta_indices[0]
    base_value = max_by(field.name, when(~is_delta, col("_part")))
    delta_sum = F.sum(when(is_delta, col(field.name)))
    return coalesce(base_value + delta_sum, base_value, delta_sum).cast(field.dataType)


def _build_pushdown_filter(matching: DataFrame) -> Column:
    """Build a pushdown predicate that keeps every match: an IN list on the first column, if it has few values."""
    key_field = matching.schema[0]
    if not isinstance(key_field.dataType, StringType | IntegralType):
        return lit(True)
    # Hex-encode the keys so arbitrary bytes survive the round trip through Python and SQL.
    hex_keys = (
        matching.select(F.hex(col(key_field.name).cast("string")))
        .dropna()
        .distinct()
        .take(MAX_PUSHED_KEYS + 1)
    )
    if not 0 < len(hex_keys) <= MAX_PUSHED_KEYS:
        return lit(bool(hex_keys))
    literals = (
        f"cast(cast(X'{hex_key}' AS string) AS {key_field.dataType.simpleString()})"
        for (hex_key,) in hex_keys
    )
    return expr(f"`{key_field.name}` IN ({', '.join(literals)})")


def _new_table_metadata(df: DataFrame) -> dict:
    return {"schema": df.schema.toNullable().jsonValue(), "keys": [], "parts": []}


class Transaction(Snapshot):
    """A snapshot with uncommitted changes. It reads its own writes, and each write returns the rows as stored."""

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> DataFrame:
        """Overwrite the table with ``df``, using Parquet ``options``. Filters on ``partition_by`` prune partitions."""
        self.tables[name] = {
            **_new_table_metadata(df),
            "partition_by": list(partition_by),
            "options": options,
        }
        return self.append(name, df)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table, creating the table if it does not exist."""
        return self.upsert(name, df, keys=())

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert ``df`` into the table on ``keys``. Only the incoming rows are written."""
        return self._add_part(name, df, keys)

    def increment(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        count: str,
        report: bool = True,
    ) -> DataFrame | None:
        """Increment the stored ``count`` column by the values in ``df`` (one row per key), writing only the deltas.

        If ``report`` is set, read the table and return the rows with their new ``count`` and their ``old_count``.
        Null keys never match and null counts propagate, so a batch containing either is upserted as totals instead.
        """
        has_null = reduce(or_, map(isnull, [*keys, count]))
        df, null_count = materialize_with_metrics(df, count_if(has_null))
        totals_df = (
            self._with_stored_counts(name, df, keys, count)
            if report or null_count
            else None
        )
        if null_count:
            self.upsert(name, totals_df.drop("old_count"), keys)
        else:
            self._add_part(name, df, keys, adds=count)
        return totals_df if report else None

    def adopt(self, name: str, path: str) -> None:
        """Register an existing Parquet table as ``name``. Its files are never copied or modified."""
        schema = self.spark.read.parquet(path).schema
        part = {"path": files.qualify_path(self.spark, path), "tier": 0}
        self.tables[name] = {"schema": schema.jsonValue(), "keys": [], "parts": [part]}

    def clear(self) -> None:
        """Drop all tables and properties."""
        self.tables.clear()
        self.properties.clear()

    def _with_stored_counts(
        self, name: str, df: DataFrame, keys: Sequence[str], count: str
    ) -> DataFrame:
        if name not in self:
            return df.withColumn("old_count", lit(0).cast("bigint"))
        stored_df = self.read(name, matching=broadcast_if_small(df.select(*keys)))
        df = df.join(
            stored_df.select(*keys, col(count).alias("old_count")), list(keys), "left"
        )
        return df.fillna({"old_count": 0}).withColumn(
            count, col(count) + col("old_count")
        )

    def _add_part(
        self, name: str, df: DataFrame, keys: Sequence[str], adds: str | None = None
    ) -> DataFrame:
        metadata = self.tables.setdefault(name, _new_table_metadata(df))
        metadata["keys"] = list(keys) or metadata["keys"]
        part = self._write_part(
            name, df.to(StructType.fromJson(metadata["schema"])), tier=0, adds=adds
        )
        written_df = self._read_parts(metadata, [part])
        if not metadata["parts"] or not written_df.isEmpty():
            if metadata["parts"] and metadata["parts"][-1].get("adds") != adds:
                self._settle(name)
            metadata["parts"].append(part)
            self._compact(name)
        return written_df

    def _settle(self, name: str) -> None:
        """Replace any delta parts with a single part containing the totals for the affected keys."""
        metadata = self.tables[name]
        if delta_parts := [part for part in metadata["parts"] if "adds" in part]:
            delta_keys_df = prepare_lookup_table(
                self._read_parts(metadata, delta_parts).select(*metadata["keys"])
            )
            metadata["parts"][-len(delta_parts) :] = [
                self._write_part(
                    name, self.read(name, delta_keys_df), delta_parts[0]["tier"]
                )
            ]

    def _write_part(
        self, name: str, df: DataFrame, tier: int, adds: str | None = None
    ) -> dict:
        path = f"{name}/{self.version + 1:08d}-{uuid.uuid4().hex}"
        writer = df.write.options(**self.tables[name].get("options", {}))
        writer.parquet(
            f"{self.root}/{path}", partitionBy=self.tables[name].get("partition_by")
        )
        return {"path": path, "tier": tier} | ({"adds": adds} if adds else {})

    def _compact(self, name: str) -> None:
        metadata = self.tables[name]
        parts = metadata["parts"]
        while (
            len(parts) >= PARTS_PER_TIER
            and parts[-PARTS_PER_TIER]["tier"] == parts[-1]["tier"]
        ):
            start = len(parts) - PARTS_PER_TIER
            adds = parts[start].get("adds")
            # Resolve deltas first, so the compacted totals include the base values stored in earlier parts.
            if start and not adds:
                self._settle(name)
            merged_df = self._read_parts(metadata, parts[start:])
            parts[start:] = [
                self._write_part(name, merged_df, parts[start]["tier"] + 1, adds)
            ]


class Store:
    """A collection of versioned tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def in_scratch(cls, spark: SparkSession, label: str) -> Store:
        """Create an empty store in the shared checkpoint directory."""
        return cls(spark, scratch_path(spark, label))

    def version(self) -> int:
        """Return the number of commits. Manifests are numbered consecutively, so exponential search finds the last."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot as of ``version``, which defaults to the latest."""
        version = self.version() if version is None else version
        return Snapshot(self.spark, self.root, version, **self._manifest(version))

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table. Use a snapshot for consistent reads across tables."""
        return self.snapshot().read(name)

    def superseded_parts(self) -> list[str]:
        """List parts from committed versions that the latest no longer references. Safe to delete once not in use."""
        latest = self.snapshot()
        active_paths = {
            part["path"]
            for metadata in latest.tables.values()
            for part in metadata["parts"]
        }
        return [
            f"{self.root}/{name}/{part}"
            for name in files.list_subfolders(self.spark, self.root)
            if name in latest
            for part in files.list_subfolders(self.spark, f"{self.root}/{name}")
            if (match := _PART_NAME.fullmatch(part))
            and int(match[1]) <= latest.version
            and f"{name}/{part}" not in active_paths
        ]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically if the block exits without an exception."""
        version = self.version()
        txn = Transaction(self.spark, self.root, version, **self._manifest(version))
        old_manifest = self._manifest_text(txn)
        yield txn
        new_manifest = self._manifest_text(txn)
        if new_manifest != old_manifest:
            files.publish_small_file(
                self.spark, self._manifest_path(version + 1), new_manifest
            )

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:08d}.json"

    def _manifest(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "properties": {}}
        return json.loads(
            files.read_small_file(self.spark, self._manifest_path(version))
        )

    @staticmethod
    def _manifest_text(snapshot: Snapshot) -> str:
        return json.dumps(
            {"tables": snapshot.tables, "properties": snapshot.properties}
        )
