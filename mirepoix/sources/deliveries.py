"""Distributed listing and reading of delivered files.

Spark's built-in file sources silently skip empty files and names that start with ``_`` or ``.``. Every file in a
delivery must be loaded or reported, so this module skips only marker and temporary files left by writers. Tasks access
the files through PyArrow, which supports local, HDFS, S3, GCS and Azure paths.

A *listing* has one row per file: ``file_name`` (its path relative to the folder), ``size`` and ``modified`` (epoch
milliseconds), plus the columns readers need: ``folder``, ``path`` and ``stored_as`` (its name in storage).
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import cache, reduce
from itertools import batched
from typing import BinaryIO
from urllib.parse import unquote_plus

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    replace,
    sha2,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from mirepoix.scratch import materialize_with_metrics
from mirepoix.session import estimate_task_count
from mirepoix.sources.files import (
    exists,
    qualify_path,
    make_folder,
    to_arrow_uri,
    walk_files,
)

# Target input size per task.
BYTES_PER_TASK = 32 << 20
_OPEN_COST_BYTES = 32 << 10
_FOLDERS_PER_TASK = 64

_LISTING_ARROW_SCHEMA = pa.schema(
    zip(
        ("file_name", "stored_as", "path", "size", "modified"),
        3 * ["string"] + 2 * ["int64"],
    )
)
_IGNORED_FILE_PATTERN = re.compile(
    r"(^|/)(_SUCCESS$|_temporary/|_spark_metadata/)|\.(crc|draft|_COPYING_)$"
)
_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|lz4|zst)$"
_CODEC_ERROR_PATTERN = re.compile(
    r"Truncated compressed stream|\w+ (inflate|decompress\w*) fail"
)
# On restore, names that a file system or reader might misinterpret are URL-encoded and given this prefix.
_ESCAPED_PREFIX = "escaped="
_PLAIN_NAME_PATTERN = r"^[A-Za-z0-9_.-]+\.(csv|json)\z"


def list_files(spark: SparkSession, path: str, required: bool = True) -> DataFrame:
    """List a single file, or a folder recursively. If ``required``, raise an error when no files are found."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Path not found: {path}")
    folder = to_arrow_uri(spark, path)
    try:
        FileSystem.from_uri(folder)
    except (pa.ArrowException, OSError):
        batches = _iter_listing_batches(
            qualify_path(spark, path), walk_files(spark, path)
        )
        listing = spark.createDataFrame(
            pa.Table.from_batches(batches, _LISTING_ARROW_SCHEMA)
        )
        listing, file_count = materialize_with_metrics(listing, count("*"))
    else:
        listing, file_count = _list_files_distributed(spark, folder)
    if required and not file_count:
        raise FileNotFoundError(f"No files found in: {path}")
    return listing.withColumn("folder", lit(folder))


def _list_files_distributed(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Return the materialized listing and file count. Traverses breadth-first, listing each level in parallel."""
    base_path = FileSystem.from_uri(folder)[1]

    def list_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, int | None, int]]:
        """Yield each entry's path, size and modification time. Subfolders have a null size and a trailing slash."""
        file_system = FileSystem.from_uri(folder)[0]
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            info = file_system.get_file_info(path)
            for entry in (
                [info]
                if info.is_file
                else file_system.get_file_info(FileSelector(path, allow_not_found=True))
            ):
                if entry.is_file:
                    yield entry.path, entry.size, (entry.mtime_ns or 0) // 10**6
                elif entry.type == FileType.Directory:
                    yield f"{entry.path}/", None, 0

    pending = spark.range(1, numPartitions=1).select(lit(base_path).alias("path"))
    level_listings = []
    total_files = 0
    while True:
        entries = pending.mapInArrow(
            lambda batches: _iter_listing_batches(base_path, list_entries(batches)),
            from_arrow_schema(_LISTING_ARROW_SCHEMA),
        )
        entries, file_count, folder_count = materialize_with_metrics(
            entries, count("size"), count_if(col("size").isNull())
        )
        level_listings.append(entries.where("size IS NOT NULL"))
        total_files += file_count
        if not folder_count:
            return reduce(DataFrame.union, level_listings), total_files
        num_tasks = min(
            folder_count, estimate_task_count(spark, folder_count, _FOLDERS_PER_TASK)
        )
        pending = (
            entries.where("size IS NULL").select("path").repartition(num_tasks, "path")
        )


def _iter_listing_batches(
    base_path: str, files: Iterable[tuple[str, int | None, int]]
) -> Iterator[pa.RecordBatch]:
    named_files = (
        (path[len(base_path) :].lstrip("/") or path.rpartition("/")[2], path, *metadata)
        for path, *metadata in files
    )
    rows = (
        (_unescape_name(name), name, *metadata)
        for name, *metadata in named_files
        if not _IGNORED_FILE_PATTERN.search(name)
    )
    for chunk in batched(rows, 10_000):
        yield pa.record_batch(
            list(map(list, zip(*chunk))), schema=_LISTING_ARROW_SCHEMA
        )


def _unescape_name(name: str) -> str:
    return (
        unquote_plus(name.removeprefix(_ESCAPED_PREFIX))
        if name.startswith(_ESCAPED_PREFIX)
        else name
    )


def is_compressed() -> Column:
    """Return whether a listed file is compressed, in which case ``size`` is a poor estimate of its data volume."""
    return col("path").rlike(_COMPRESSED_FILE_PATTERN)


def repartition_files(listing: DataFrame) -> DataFrame:
    """Repartition a listing by path, choosing the partition count from the total file size."""
    cost_bytes = (
        0
        if listing.isStreaming
        else listing.coalesce(1).agg(F.sum(col("size") + _OPEN_COST_BYTES)).first()[0]
    )
    return listing.repartition(
        estimate_task_count(listing.sparkSession, cost_bytes or 0, BYTES_PER_TASK),
        "path",
    )


class _DecompressedStream(io.RawIOBase):
    """A decompressing stream. Corrupt or truncated input ends in a null byte so that parsers treat it as malformed."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            return 0 if self._stream.closed else self._stream.readinto(buffer)
        except OSError as error:
            # Storage errors do not indicate a corrupt file, so re-raise them and let Spark retry the task.
            if not _CODEC_ERROR_PATTERN.match(str(error)):
                raise
        self._stream.close()
        buffer[0] = 0
        return 1

    def close(self) -> None:
        self._stream.close()
        super().close()


def open_files(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, BinaryIO]]:
    """Yield each file's row and a binary stream, given listing rows or rows with ``content``. Runs on executors."""
    get_file_system = cache(lambda folder: FileSystem.from_uri(folder)[0])
    for file in (row for batch in batches for row in batch.to_pylist()):
        if "content" in file:
            raw = io.BytesIO(file["content"])
        elif re.search(_COMPRESSED_FILE_PATTERN, file["path"]):
            raw = _DecompressedStream(
                get_file_system(file["folder"]).open_input_stream(file["path"])
            )
        else:
            raw = get_file_system(file["folder"]).open_input_file(file["path"])
        with io.BufferedReader(raw) as stream:
            yield file, stream


def _map_files(
    listing: DataFrame, read_fn: Callable[[BinaryIO], bytes], output_col: str
) -> DataFrame:
    """Apply ``read_fn`` to each file and return ``file_name`` with the result as a string in ``output_col``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(
            (
                (file["file_name"], read_fn(stream))
                for file, stream in open_files(batches)
            ),
            32,
        ):
            yield pa.record_batch(
                list(map(list, zip(*chunk))), names=["file_name", output_col]
            )

    results = repartition_files(listing).mapInArrow(
        read_partition, f"file_name string, {output_col} binary"
    )
    return results.withColumn(output_col, col(output_col).cast("string"))


def read_file_contents(files: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``content``, reading the files unless already loaded. Each file must fit in one row."""
    if "content" in files.columns:
        return files.select("file_name", "content")
    return _map_files(files, lambda stream: stream.read(), "content")


def compute_file_digests(files: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``sha256`` for listed files, or for rows that already have ``content``."""
    if "content" in files.columns:
        return files.select("file_name", sha2("content", 256).alias("sha256"))
    return _map_files(
        files,
        lambda stream: hashlib.file_digest(stream, "sha256").hexdigest().encode(),
        "sha256",
    )


def restore_files(archive: DataFrame, folder: str) -> str:
    """Restore rows of ``file_name`` and ``content`` as files in ``folder`` and return its path.

    Executors write each file to a temporary path and then rename it, so task retries are idempotent.
    """
    uri = make_folder(archive.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                temp_path = f"{base_path}/.{uuid.uuid4().hex}.draft"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{base_path}/{name}")
            yield batch.select(["file_name"])

    original_name = col("file_name")
    escaped_name = concat(
        lit(_ESCAPED_PREFIX), replace(url_encode(original_name), lit("."), lit("%2E"))
    )
    safe_name = when(original_name.rlike(_PLAIN_NAME_PATTERN), original_name).otherwise(
        escaped_name
    )
    written = archive.select(safe_name.alias("file_name"), "content").mapInArrow(
        write_partition, "file_name string"
    )
    written.write.format("noop").mode("append").save()
    return folder
