"""Test that WARC archives round-trip losslessly and conform to the container format."""

import base64
import hashlib
import random
import struct
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from mirepoix.llm import queries, warc, warc_format
from mirepoix.llm.warc import ArchiveOptions, fetch_pages, read_archives, write_archives
from tests.llm.corpora import (
    sort_rows,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)

# Synthetic pages, including one whose payload looks like a WARC record.
PAGE_TEMPLATE = (
    "<html><nav>" + " ".join(prose(random.Random(0), 200)) + "</nav><p>{}</p></html>"
)
PAGES = [
    (
        page_id,
        f"https://example.com/{page_id}",
        PAGE_TEMPLATE.format(page_id % 3 and page_id),
    )
    for page_id in range(300)
]
PAGES += [
    (400, None, None),
    (401, "", ""),
    (
        402,
        "https://example.com/ü b\r\nWARC-Type: x",
        "naïve 😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (403, "https://example.com/twice", "repeated row"),
    (403, "https://example.com/twice", "repeated row"),
    (403, "https://example.com/twice", "same id, other payload"),
    (None, "https://example.com/no-id", "repeated row"),
    (None, "https://example.com/no-id", "only without an id"),
    (404, "https://example.com/long", " ".join(prose(random.Random(1), 200_000))),
]
SUMMARY_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def pages(spark, rows):
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(with_conflicting_columns(table))


def expected_records(rows, min_bytes=0):
    page_id_by_payload = {}
    for page_id, _, html in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0), reverse=True
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if payload in page_id_by_payload and len(payload) >= min_bytes:
            yield page_id, len(payload), digest, "revisit", page_id_by_payload[
                payload
            ], None
        else:
            page_id_by_payload[payload] = page_id
            yield page_id, len(payload), digest, "response", None, payload


@pytest.mark.parametrize(
    ("rows", "min_bytes"), [(PAGES, 0), (PAGES, 13), (PAGES[300:301], 0), ([], 0)]
)
def test_round_trip(spark, tmp_path, rows, min_bytes):
    crawl_dir = str(tmp_path / "my crawl")
    write_archives(
        pages(spark, rows), crawl_dir, ArchiveOptions(min_revisit_bytes=min_bytes)
    )
    assert sort_rows(
        read_archives(spark, crawl_dir).select(*SUMMARY_COLUMNS, "payload")
    ) == sort_rows(expected_records(rows, min_bytes))


def test_each_record_decompresses_independently_with_file_dictionary(spark, tmp_path):
    write_archives(pages(spark, PAGES[:-1]), str(tmp_path / "crawl"))
    records = []
    bytes_with_dict = 0
    bytes_without_dict = 0
    for entry in spark.read.parquet(str(tmp_path / "crawl" / "index")).collect():
        data = (tmp_path / "crawl" / "archives" / entry.file).read_bytes()
        magic, size = struct.unpack_from("<II", data)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + size])
        )
        frame = data[entry.offset : entry.offset + entry.length]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        records.append(
            dict(
                line.split(": ", 1)
                for line in record.split(b"\r\n\r\n")[0].decode().split("\r\n")[1:]
            )
        )
        bytes_with_dict = bytes_with_dict + len(frame)
        bytes_without_dict = bytes_without_dict + len(zstandard.compress(record))
    assert bytes_with_dict < 0.5 * bytes_without_dict
    records_by_id = {record["WARC-Record-ID"]: record for record in records}
    assert len(records_by_id) == len(PAGES) - 1
    for revisit in (record for record in records if record["WARC-Type"] == "revisit"):
        response = records_by_id[revisit["WARC-Refers-To"]]
        assert (response["WARC-Type"], response["WARC-Payload-Digest"]) == (
            "response",
            revisit["WARC-Payload-Digest"],
        )


def test_write_is_deterministic_and_refuses_to_overwrite(spark, tmp_path):
    for name, rows in (("one", PAGES), ("two", PAGES[::-1])):
        write_archives(
            pages(spark, rows),
            str(tmp_path / name),
            captured=datetime(2024, 5, 6, tzinfo=UTC),
        )
    first_output, second_output = (
        {
            file.name: file.read_bytes()
            for file in (tmp_path / name / "archives").iterdir()
        }
        for name in ("one", "two")
    )
    assert first_output == second_output
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, PAGES), str(tmp_path / "one"))


def test_reads_files_in_splits_and_fetches_only_requested_frames(
    spark, tmp_path, monkeypatch
):
    crawl_dir = tmp_path / "crawl"
    write_archives(pages(spark, PAGES), str(crawl_dir))
    monkeypatch.setattr(warc, "BYTES_PER_RUN", 1000)
    assert sort_rows(
        read_archives(spark, str(crawl_dir)).select(*SUMMARY_COLUMNS, "payload")
    ) == sort_rows(expected_records(PAGES))

    # Zero out unrequested frames to verify that the fetch does not depend on them.
    for entry in (
        spark.read.parquet(str(crawl_dir / "index"))
        .filter("page_id BETWEEN 10 AND 290")
        .collect()
    ):
        with (crawl_dir / "archives" / entry.file).open("r+b") as file:
            file.seek(entry.offset)
            file.write(bytes(entry.length))
    page_ids = [0, 3, 3, 4, 400, 402, 403, 999]
    requests_df = spark.createDataFrame(
        [(page_id, "clash") for page_id in [*page_ids, None]],
        "page_id bigint, url string",
    )
    fetched = fetch_pages(requests_df, str(crawl_dir)).collect()
    expected = [
        (page_id, html or "") for page_id, _, html in PAGES if page_id in page_ids
    ]
    assert sort_rows((row.page_id, row.html) for row in fetched) == sort_rows(expected)
    assert [row.url for row in fetched if row.page_id == 3] == ["https://example.com/3"]
    assert fetch_pages(requests_df.limit(0), str(crawl_dir)).collect() == []


def test_raises_on_truncated_file(spark, tmp_path):
    write_archives(pages(spark, PAGES[:20]), str(tmp_path / "crawl"))
    file = next((tmp_path / "crawl" / "archives").iterdir())
    file.write_bytes(file.read_bytes()[:-5])
    with pytest.raises(PythonException, match="ends inside the record"):
        read_archives(spark, str(tmp_path / "crawl")).collect()


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    expected = expected_records(
        read_stored_rows(sample_dir, "pages", "page_id", "url", "html")
    )
    assert sort_rows(queries.archived_pages(spark, sample_dir)) == sort_rows(
        row[:-1] for row in expected
    )


@pytest.mark.parametrize("sizes", [[33 << 20], [300], [300_000] * 3, [500] * 20_000])
def test_dictionary_training_sample_is_bounded(sizes):
    samples = warc_format.collect_training_samples(
        (bytes(size) for size in sizes), 1 << 20
    )
    assert len(samples) >= 16 and sum(map(len, samples)) <= 1 << 20
