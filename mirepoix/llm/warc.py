"""Read and write web pages as dictionary-compressed WARC files with deduplicated payloads.

Tasks access the files through PyArrow, so the folder must be on a file system that PyArrow supports.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched, chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from mirepoix.llm import warc_format
from mirepoix.llm.frames import text_or_empty
from mirepoix.scratch import materialize, materialize_with_metrics
from mirepoix.session import estimate_task_count
from mirepoix.sources.files import exists, make_folder, to_arrow_uri

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_HEADER_BYTES = 500
_BATCH_BYTES = 4 << 20
# Target compressed size of a run (a contiguous range of records read together). Each task reads several runs.
BYTES_PER_RUN = 1 << 20
_BYTES_PER_READER = 32 << 20

_PLACE = [
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("page_id", pa.int64()),
    ("record_type", pa.string()),
]
_INDEX = pa.schema(
    [*_PLACE, ("length", pa.int64()), ("url", pa.string()), ("content", pa.binary())]
)
_RECORDS = pa.schema(
    [
        *_PLACE,
        ("url", pa.string()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.int64()),
    ]
)


@dataclass(frozen=True)
class ArchiveOptions:
    """WARC writer settings.

    Each file holds about ``bytes_per_file`` of page data, and its dictionary is trained on its first ``sample_bytes``.
    """

    min_revisit_bytes: int = 0
    bytes_per_file: int = 256 << 20
    sample_bytes: int = 4 << 20
    dictionary_bytes: int = 110 << 10
    level: int = 5


def write_archives(
    pages: DataFrame,
    folder: str,
    options: ArchiveOptions = ArchiveOptions(),
    captured: datetime | None = None,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new ``folder``.

    WARC files go in ``archives``. ``index`` is a Parquet table of each record's file, offset, length, url and payload
    SHA-256 (``content``); it is committed last, so a folder without it is incomplete. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is written as a response and the rest
    as revisits of it. Records are timestamped with ``captured``, which defaults to the current time.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and characters that are invalid in a URI are
    percent-encoded. Null ids sort lowest. Exact duplicates of a response's row are written as revisits. Very large
    pages are stored in full but contribute at most ``sample_bytes`` to dictionary training. Empty input produces no
    archive files. Other columns are ignored.
    """
    spark = pages.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    uri = make_folder(spark, f"{folder}/archives")
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    pages = pages.select(
        col("page_id").cast("bigint"),
        text_or_empty("url"),
        text_or_empty("html").cast("binary"),
    )
    pages = pages.toDF("page_id", "url", "payload").withColumn(
        "content", unhex(sha2("payload", 256))
    )
    metadata_df = pages.select(
        "page_id", "url", "content", octet_length("payload").alias("size")
    )
    metadata_df, total_bytes = materialize_with_metrics(
        metadata_df, F.sum(col("size") + _HEADER_BYTES)
    )
    duplicate_markers_df = _find_duplicate_payloads(
        metadata_df.where(col("size") >= options.min_revisit_bytes)
    )

    # Each duplicate marker sorts just before its page. Pages are shuffled once, by id, so hot payloads cause no skew.
    combined_df = pages.unionByName(duplicate_markers_df, allowMissingColumns=True)
    combined_df = combined_df.repartition(
        estimate_task_count(spark, total_bytes or 0, options.bytes_per_file),
        "page_id",
        "url",
    )
    combined_df = combined_df.sortWithinPartitions(
        "page_id", "url", "content", col("original").isNull()
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"pages-{TaskContext.get().partitionId():06d}.warc.zst"
        rows = (row for batch in batches for row in batch.to_pylist())
        for entries in batched(
            _write_file(_build_records(rows, date), uri, name, options), 10_000
        ):
            yield pa.RecordBatch.from_pylist(list(entries), _INDEX)

    combined_df.mapInArrow(write_partition, from_arrow_schema(_INDEX)).write.parquet(
        f"{folder}/index"
    )


def _find_duplicate_payloads(metadata_df: DataFrame) -> DataFrame:
    """Return each page whose payload occurs more than once, with the ``original`` page that stores the payload."""
    original = F.max(struct("page_id", "url")).alias("original")
    duplicates_df = (
        metadata_df.groupBy("content")
        .agg(original, count("*").alias("copies"))
        .where("copies > 1")
    )
    # Checkpoint the aggregate before joining so that a skewed join key (a hot payload) can be split across tasks.
    return metadata_df.join(materialize(duplicates_df.drop("copies")), "content").drop(
        "size"
    )


def _target_uri(page: dict) -> str:
    return quote(page["url"], safe=_URI_PUNCTUATION) or "about:blank"


def _record_id(page: dict, content: bytes, date: str, repeat: int = 0) -> str:
    """Return a deterministic record id, so task retries and tasks that reference the record compute the same value."""
    name = f"{date} {page['page_id']} {repeat} {content.hex()} {page['url']}"
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.sha1(name.encode()).digest()[:16], version=5)}>"


def _build_records(rows: Iterator[dict], date: str) -> Iterator[tuple[dict, bytes]]:
    """Yield the index entry and serialised WARC record for each page."""
    previous_key, original, occurrence = None, None, 0
    for row in rows:
        page = {"page_id": row["page_id"], "url": row["url"]}
        content = row["content"]
        payload = row["payload"]
        if (page, content) != previous_key:
            previous_key = (page, content)
            original = row["original"]
            occurrence = 0
        if payload is None:
            continue
        is_response = original is None or (original == page and not occurrence)
        fields = {
            "WARC-Type": "response" if is_response else "revisit",
            "WARC-Record-ID": _record_id(page, content, date, occurrence),
            "WARC-Date": date,
            "WARC-Target-URI": _target_uri(page),
            "WARC-Payload-Digest": f"sha1:{warc_format.digest(payload)}",
            "Page-ID": page["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        if not is_response:
            fields |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _record_id(original, content, date),
                "WARC-Refers-To-Target-URI": _target_uri(original),
                "WARC-Refers-To-Date": date,
                "WARC-Truncated": "length",
                "Refers-To-Page-ID": original["page_id"],
            }
        http_headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(payload),
        }
        block = warc_format.build_message(
            "HTTP/1.1 200 OK", http_headers, payload if is_response else b""
        )
        entry = {
            **page,
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "content": content,
        }
        yield entry, warc_format.record(fields, block)
        occurrence += 1


def _write_file(
    records: Iterator[tuple[dict, bytes]], uri: str, name: str, options: ArchiveOptions
) -> Iterator[dict]:
    """Write an archive to a hidden temporary file, then rename it. Retries are idempotent and write the same bytes."""
    buffered_records, buffered_bytes = [], 0
    while buffered_bytes < options.sample_bytes and (record := next(records, None)):
        buffered_records.append(record)
        buffered_bytes += len(record[1])
    if not buffered_records:
        return
    samples = warc_format.collect_training_samples(
        (data for _, data in buffered_records), options.sample_bytes
    )
    dictionary = warc_format.train_dictionary(
        samples, options.dictionary_bytes, options.level
    )
    compressor = zstandard.ZstdCompressor(
        level=options.level, dict_data=dictionary, write_checksum=True
    )
    file_system, base_path = FileSystem.from_uri(uri)
    temp_path = f"{base_path}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        offset = stream.write(warc_format.build_dictionary_frame(dictionary))
        for entry, data in chain(buffered_records, records):
            length = stream.write(compressor.compress(data))
            yield {**entry, "file": name, "offset": offset, "length": length}
            offset += length
    file_system.move(temp_path, f"{base_path}/{name}")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records in ``folder``, using the index to split files across tasks.

    Each row has ``file``, ``offset``, ``page_id``, ``record_type``, ``url``, ``payload`` (null for a revisit), the full
    payload's ``payload_bytes`` and ``payload_digest``, and the page that a revisit ``refers_to``. A missing, truncated
    or corrupt file raises an error.
    """
    grouped_index = _read_index(spark, folder).groupBy(
        "file", floor(col("offset") / BYTES_PER_RUN)
    )
    runs_df = grouped_index.agg(
        F.min("offset").alias("offset"),
        F.sum("length").alias("length"),
        count("*").alias("count"),
    )
    return _read_runs(runs_df, folder)


def fetch_pages(page_ids_df: DataFrame, folder: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for the archived records whose ``page_id`` is in ``page_ids_df``.

    Only the frames containing the requested payloads are read, once each; a revisit resolves to its response's payload.
    Null, unknown and duplicate ids in ``page_ids_df`` are ignored.
    """
    index_df = _read_index(page_ids_df.sparkSession, folder)
    pages = materialize(
        index_df.select("page_id", "url", "content").join(
            page_ids_df.select("page_id"), "page_id", "semi"
        )
    )
    responses_df = index_df.where("record_type = 'response'").join(
        pages.select("content").distinct(), "content", "semi"
    )
    locations_df = responses_df.groupBy("content").agg(
        F.min(struct("file", "offset", "length")).alias("place")
    )
    locations_df = materialize(locations_df.select("content", "place.*"))
    payloads_df = _read_runs(locations_df.withColumn("count", lit(1)), folder).join(
        locations_df, ["file", "offset"]
    )
    html = col("payload").cast("string").alias("html")
    return pages.join(payloads_df.select("content", html), "content").drop("content")


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_INDEX)).parquet(f"{folder}/index")


def _read_runs(runs_df: DataFrame, folder: str) -> DataFrame:
    """Read each run: ``count`` records spanning ``length`` bytes of ``file``, starting at ``offset``."""
    runs_df, total_bytes = materialize_with_metrics(
        runs_df.select("file", "offset", "length", "count"), F.sum("length")
    )
    uri = to_arrow_uri(runs_df.sparkSession, f"{folder}/archives")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, file_runs in groupby(
            (run for batch in batches for run in batch.to_pylist()), itemgetter("file")
        ):
            yield from _read_file(uri, name, file_runs)

    partitioned_df = runs_df.repartitionByRange(
        estimate_task_count(runs_df.sparkSession, total_bytes or 0, _BYTES_PER_READER),
        "file",
        "offset",
    )
    return partitioned_df.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORDS)
    )


def _read_file(uri: str, name: str, runs: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    file_system, base_path = FileSystem.from_uri(uri)
    rows, buffered_bytes = [], 0
    with file_system.open_input_file(f"{base_path}/{name}") as stream:
        decompressor = warc_format.open_container(stream)
        for run in runs:
            stream.seek(run["offset"])
            remaining = run["count"]
            for offset, data in islice(
                warc_format.read_frames(stream, decompressor), remaining
            ):
                rows.append({"file": name, "offset": offset, **_parse_record(data)})
                buffered_bytes, remaining = buffered_bytes + len(data), remaining - 1
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                    rows, buffered_bytes = [], 0
            if remaining:
                raise EOFError(
                    f"{name} does not hold the records that the index lists."
                )
    yield pa.RecordBatch.from_pylist(rows, _RECORDS)


def _parse_record(data: bytes) -> dict:
    fields, block = warc_format.parse_record(data)
    http_headers, payload = warc_format.parse_message(block)
    is_response = fields["warc-type"] == "response"
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if is_response and warc_format.digest(payload) != digest:
        raise ValueError(
            f"The payload of {fields['warc-record-id']} does not match its digest."
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "record_type": fields["warc-type"],
        "url": fields["warc-target-uri"],
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload_digest": digest,
        "refers_to": refers_to,
    }
