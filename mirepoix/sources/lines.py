"""Read listed files line by line.

Spark's text source reads, splits and decompresses the files. Those it would skip or misread fall back to PyArrow.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import reduce
from itertools import batched
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    struct,
    substring_index,
    timestamp_seconds,
    url_decode,
)

from mirepoix.operators.skew import broadcast_if_small, prepare_lookup_table
from mirepoix.scratch import materialize
from mirepoix.sources.deliveries import open_files, repartition_files

# Spark skips hidden files, and Hadoop cannot open names with a colon or decompress standard LZ4 and Zstandard files.
_SPARK_UNREADABLE_PATTERN = r"(^|/)[_.]|:|\.(lz4|zst)$"


def read_lines(listing: DataFrame) -> DataFrame:
    """Read ``file_name``, ``position`` and ``line`` for every non-empty line in a batch or streaming file listing.

    Lines end in LF or CRLF, and any byte order mark is stripped. Positions increase within a file but may have gaps.
    """
    return _read_all_lines(listing).filter("line != ''")


def read_lines_after_header(listing: DataFrame) -> DataFrame:
    """Read lines like :func:`read_lines`, but skip the first line of each file even if it is empty. Batch only."""
    lines = materialize(_read_all_lines(listing))
    headers = prepare_lookup_table(
        lines.groupBy("file_name").agg(F.min("position").alias("position"))
    )
    return lines.filter("line != ''").join(headers, headers.columns, "left_anti")


def _read_all_lines(listing: DataFrame) -> DataFrame:
    needs_arrow = lit(listing.isStreaming) | col("stored_as").rlike(
        _SPARK_UNREADABLE_PATTERN
    )
    spark_readable = listing.filter(~needs_arrow)
    groups = (
        []
        if listing.isStreaming
        else listing.groupBy("folder", needs_arrow).agg(F.min("modified")).collect()
    )
    line_dfs = [
        _read_lines_with_spark(spark_readable, folder, min_modified_ms)
        for folder, use_arrow, min_modified_ms in groups
        if not use_arrow
    ]
    if len(line_dfs) < max(len(groups), 1):
        line_dfs.append(_read_lines_with_arrow(listing.filter(needs_arrow)))
    line_without_cr = expr(
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
    )
    return reduce(DataFrame.unionByName, line_dfs).withColumn("line", line_without_cr)


def _read_lines_with_spark(
    listing: DataFrame, folder: str, min_modified_ms: int
) -> DataFrame:
    """Read a folder's listed files, pruning files older than ``min_modified_ms`` (e.g. earlier loads) from the scan."""
    glob_escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(folder))
    scan = listing.sparkSession.read.text(
        glob_escaped_path, lineSep="\n", recursiveFileLookup=True
    )
    metadata = col("_metadata")
    depth = len(urlsplit(folder).path.rstrip("/").split("/"))
    relative_path = regexp_extract(
        metadata["file_path"], rf"^[^:]+:(?://[^/]*)?+(?:[^/]*/){{{depth}}}(.*)", 1
    )
    encoded_name = coalesce(
        nullif(relative_path, lit("")), substring_index(metadata["file_path"], "/", -1)
    )
    stored_as = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    is_recent = metadata["file_modification_time"] >= timestamp_seconds(
        lit(min_modified_ms // 1000)
    )
    position = struct(
        metadata["file_block_start"].alias("part"),
        monotonically_increasing_id().alias("row"),
    )
    lines = scan.filter(is_recent & ~stored_as.rlike(_SPARK_UNREADABLE_PATTERN)).select(
        stored_as, position, "value"
    )
    name_lookup = broadcast_if_small(
        listing.filter(col("folder") == folder).select("stored_as", "file_name")
    )
    return (
        lines.toDF("stored_as", "position", "line")
        .join(name_lookup, "stored_as")
        .select("file_name", "position", "line")
    )


def _read_lines_with_arrow(listing: DataFrame) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            (
                file["file_name"],
                line_no,
                line.removeprefix(b"" if line_no else BOM_UTF8).removesuffix(b"\n"),
            )
            for file, stream in open_files(batches)
            for line_no, line in enumerate(stream)
        )
        for chunk in batched(lines, 2000):
            yield pa.record_batch(
                list(map(list, zip(*chunk))), names=["file_name", "row", "line"]
            )

    lines = repartition_files(listing).mapInArrow(
        read_partition, "file_name string, row bigint, line binary"
    )
    return lines.selectExpr(
        "file_name", "struct(0L AS part, row) AS position", "string(line) AS line"
    )
