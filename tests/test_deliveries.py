"""Tests that no input file, element or line is silently dropped. All malformed data is synthetic."""

import gzip
import io
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st

from mirepoix.plans.responses import write_lookup_responses
from mirepoix.session import configure
from mirepoix.sources import event_csv
from mirepoix.sources.deliveries import list_files
from mirepoix.sources.lines import read_lines
from mirepoix.sources.requests import parse_lookups, read_lookups, read_uploads
from mirepoix.streaming import requests
from mirepoix.streaming.sources import Inbox
from tests.catalog import run_queries
from tests.compare import assert_same_rows, rows

JSON_VALUES = st.recursive(
    st.none() | st.integers(0, 9) | st.text(',]["\\ é', max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text("a,}", max_size=2), children, max_size=2),
)
CORRUPTIONS = st.lists(
    st.tuples(
        st.integers(0, 80), st.sampled_from(["", ",", " ,", "]", "[", '"', "   "])
    ),
    max_size=2,
)


def test_lists_directory_tree_recursively_in_parallel(spark, tmp_path):
    data_files = [
        "top.json",
        "old.crc/a.json",
        *(f"day={day}/hour={hour}/b.json" for day in range(4) for hour in range(6)),
    ]
    for name in [*data_files, "day=1/_temporary/0/c.json", "day=2/_SUCCESS"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("[]")
    (tmp_path / "day=9").mkdir()
    listing = (
        list_files(spark, f"{tmp_path}/")
        .selectExpr("file_name", "path", "spark_partition_id() AS task")
        .collect()
    )
    assert_same_rows(
        [row[:2] for row in listing],
        [(name, str(tmp_path / name)) for name in data_files],
    )
    assert len({row.task for row in listing if "hour=" in row.path}) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_no_input_files_returns_no_rows(spark, tmp_path):
    pq.write_table(
        pa.schema({"file_name": pa.string(), "content": pa.string()}).empty_table(),
        tmp_path / "recipe_files.parquet",
    )
    results = run_queries(
        spark,
        str(tmp_path),
        ["read_recipe_json", "ingest_recipes", "stream_ingest_recipes"],
    )
    assert [result.result() for result in results.values()] == [[]] * 3


@pytest.mark.parametrize("bytes_per_task", [40_000, 1 << 20])
def test_both_event_readers_skip_only_the_first_line(spark, tmp_path, bytes_per_task):
    spark = configure(spark.newSession())
    spark.conf.set("spark.sql.files.maxPartitionBytes", bytes_per_task)
    contents = {
        "blank first line.csv": "\nfirst event\nsecond",
        "_windows.csv": "\r\n\r\nfirst\revent\r\n\r\n \r\n",
        "empty.csv": "",
        "long.csv": "".join(f"{i:09d}\n" for i in range(9000))
        + "x" * 90_000
        + "\nlast",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    archived_df = event_csv.split_event_lines(
        spark.createDataFrame(list(contents.items()), ["file_name", "content"])
    )
    file_rows = sorted(
        event_csv.read_event_lines(list_files(spark, str(tmp_path))).collect()
    )
    assert file_rows == sorted(archived_df.filter("line != ''").collect())
    assert len(file_rows) == 2 + 2 + 9001


def test_uses_native_scan_and_falls_back_only_for_unsupported_files(spark, tmp_path):
    input_dir = tmp_path / "in [1] +%20é"
    content = "\ufeffone\r\n\ntwo \r two\nthree".encode()
    native_files = ["a b+%41é.txt", "day=1/b.txt", "c.txt.gz", "d.txt.bz2"]
    fallback_files = ["_e.txt", ".f/g.txt", "h:1.txt", "i.txt.zst", "j.txt.lz4"]
    for names in (native_files, native_files + fallback_files):
        for name in names:
            (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
            with pa.output_stream(input_dir / name) as file:
                file.write(content)
        (input_dir / "empty.txt").touch()
        lines_df = read_lines(list_files(spark, str(input_dir)))
        actual = (
            lines_df.orderBy("file_name", "position")
            .select("file_name", "line")
            .collect()
        )
        assert actual == [
            (name, line)
            for name in sorted(names)
            for line in ("one", "two \r two", "three")
        ]
        plan = lines_df._jdf.queryExecution().executedPlan().toString()
        assert "FileScan text" in plan
        assert ("InArrow" in plan) == (names != native_files)
    for name in (native_files[0], fallback_files[0]):
        assert rows(
            read_lines(list_files(spark, str(input_dir / name))).select("file_name")
        ) == 3 * [(name,)]


def test_files_older_than_listed_files_are_not_opened(spark, tmp_path):
    (tmp_path / "loaded.txt.gz").write_text("opening this would fail")
    os.utime(tmp_path / "loaded.txt.gz", (1e9, 1e9))
    (tmp_path / "new.txt").write_text("new")
    files_df = list_files(spark, str(tmp_path)).filter("file_name = 'new.txt'")
    (tmp_path / "after the listing.txt").write_text("not yet")
    assert rows(read_lines(files_df).select("line")) == [("new",)]


def test_reads_lines_from_hadoop_only_filesystem(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one")
    (tmp_path / "empty.txt").touch()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.site.link./inbox", tmp_path.as_uri()
    )
    files_df = list_files(spark, "viewfs://site/inbox")
    assert rows(files_df.select("file_name")) == [("a.txt",), ("empty.txt",)]
    assert rows(read_lines(files_df).select("file_name", "line")) == [("a.txt", "one")]


def test_batch_and_stream_report_one_error_per_invalid_lookup_line(
    spark, tmp_path, store
):
    malformed_lines = [
        "{",
        "{",
        "[1]",
        '{"query_id": "9", "ingredient": "salt"}',
        '{"query_id": 1} trailing',
    ]
    wrong_type_lines = [
        '{"query_id": 3, "ingredient": "salt", "result_limit": "ten"}',
        '{"query_id": 4, "ingredient": 7}',
    ]
    wrong_type_lines += [
        f'{{"query_id": {5 + i}, "ingredient": "salt", "result_limit": {limit}}}'
        for i, limit in enumerate(["1.5", "true", 2**40])
    ]
    valid_lines = [
        '{"query_id": 1, "ingredient": "salt", "result_limit": "1"}',
        '{"query_id": 2, "ingredient": "salt", "result_limit": null}',
    ]
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "_today.json").write_text(
        "\n".join(malformed_lines + 2 * wrong_type_lines + 2 * valid_lines)
    )
    pairs_df = spark.createDataFrame(
        [("salt", "rice", 4), ("salt", "oil", 3)],
        ["ingredient_a", "ingredient_b", "pair_count"],
    )

    batch_df = write_lookup_responses(
        read_lookups(spark, str(tmp_path / "log")), pairs_df, str(tmp_path / "out")
    )
    errors_df = batch_df.filter("error_type = 'ValidationError'").select(
        "query_id", "error_type", "detail", "line"
    )
    assert_same_rows(
        errors_df.select("query_id", "line"),
        [*((None, line) for line in malformed_lines), *enumerate(wrong_type_lines, 3)],
    )
    assert rows(batch_df.selectExpr("query_id", "inline(cooccurrence)")) == [
        (1, "rice", 4),
        (2, "oil", 3),
        (2, "rice", 4),
    ]

    stream_df = parse_lookups(
        read_lines(Inbox(spark, str(tmp_path / "log"), f"{store.root}/inbox").files())
    )
    requests.answer_lookups(stream_df, pairs_df, store).awaitTermination()
    assert_same_rows(store.read(requests.FAILED_LOOKUPS_TABLE), errors_df.collect())
    answers_df = store.read(requests.ANSWERS_TABLE).select(
        "query_id", "partner", "pair_count"
    )
    assert rows(answers_df) == rows(
        batch_df.selectExpr("query_id", "inline(cooccurrence)")
    )


def test_upload_type_errors_name_the_invalid_field(spark, tmp_path):
    cases = [
        (
            {
                "name": "Toast",
                "ingredients": [{"name": "bread", "quantity": "1"}, None, {}],
            },
            None,
        ),
        ("Toast", "recipe"),
        ({"name": 7, "ingredients": []}, "recipe.name"),
        ({"name": "Toast", "ingredients": "bread"}, "recipe.ingredients"),
        ({"name": "Toast", "ingredients": ["bread"]}, "recipe.ingredients"),
        (
            {"name": "Toast", "ingredients": [{"name": "bread", "quantity": 2}]},
            "recipe.ingredients",
        ),
    ]
    lines = (
        json.dumps({"query_id": query_id, "recipe": recipe})
        for query_id, (recipe, _) in enumerate(cases)
    )
    (tmp_path / "uploads.json").write_text("\n".join(lines))
    errors = dict(
        read_uploads(spark, str(tmp_path)).select("query_id", "problem").collect()
    )
    assert errors == {
        query_id: field and f"Wrong type: {field}"
        for query_id, (_, field) in enumerate(cases)
    }
