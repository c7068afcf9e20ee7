"""Tests that a file's status depends only on its own syntax, never on other files. All corrupt data is synthetic."""

import gzip
import io
import json
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import strategies as st

from mirepoix.plans import recipe_store
from mirepoix.streaming.recipes import ingest_recipe_files
from mirepoix.streaming.sources import Inbox
from tests.compare import assert_same_rows, rows

JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.sampled_from([0, -7, 120, 0.25, 1e22])
    | st.text(',]["\\ é\n', max_size=4)
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["id", "x", ""]), children),
)
CORRUPTIONS = st.lists(
    st.tuples(
        st.integers(0, 90), st.sampled_from(["", ",]", "NaN", "\t", *',:][{}"\\0.e-'])
    ),
    max_size=2,
)
RECIPE_JSON = json.dumps(
    {"id": "1", "ingredients": ["salt", "rice"], "notes": "x" * 950}
)
PARSER_LIMIT_CASES = {
    "nesting": '"x": ' + "[" * 1100 + "]" * 1100,
    "far deeper nesting": '"x": ' + '[{"a":' * 40_000 + "1" + "}]" * 40_000,
    "number": '"x": ' + "9" * 1200,
    "far longer number": '"x": -' + "9" * 9000 + ".5e-" + "9" * 9000,
    "name": '"' + "n" * 60_000 + '": 1',
    "string": '"x": "' + "s\\n" * 3_000_000 + '"',
}


def summarize_value(value):
    def drop_contents(item):
        return type(item)() if isinstance(item, list | dict) else item

    def truncate_nesting(item):
        return (
            list(map(drop_contents, item))
            if isinstance(item, list)
            else drop_contents(item)
        )

    return (
        {"id": truncate_nesting(value["id"])}
        if isinstance(value, dict) and "id" in value
        else truncate_nesting(value)
    )


def kinds(value):
    """Replace every number with a placeholder, since a JSON outline may truncate numbers."""
    if isinstance(value, dict | list):
        return (
            {"id": kinds(value["id"])}
            if value and isinstance(value, dict)
            else value and list(map(kinds, value))
        )
    return "number" if type(value) in (int, float) else value


def make_corrupt_json(size_mb, missing_char):
    num_records = size_mb * 1000
    return (
        "["
        + ",".join(
            [RECIPE_JSON] * 3
            + [RECIPE_JSON[::-1].replace(missing_char, "", 1)[::-1]]
            + [RECIPE_JSON] * num_records
        )
        + "]"
    )


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    """Create a directory with one valid file and several corrupt ones. Return its path and the corrupt file names."""
    input_dir = tmp_path_factory.mktemp("delivery")
    for i, (size_mb, missing_char) in enumerate(
        [(1, "}"), (1, '"'), (20, "}"), (20, '"'), (20, "{"), (20, "]")]
    ):
        (input_dir / f"{i}.json").write_text(make_corrupt_json(size_mb, missing_char))
    (input_dir / "huge.json.gz").write_bytes(
        gzip.compress(make_corrupt_json(200, "}").encode(), compresslevel=1)
    )
    (input_dir / "endless string.json").write_text('[{"id": "' + "x" * 20_000_000)
    for suffix, codec in {
        "gz": "gzip",
        "zst": "zstd",
        "lz4": "lz4",
        "bz2": "bz2",
    }.items():
        with pa.output_stream(input_dir / f"cut off.json.{suffix}", codec) as file:
            file.write(f"[{RECIPE_JSON}]".encode())
        (input_dir / f"cut off.json.{suffix}").write_bytes(
            (input_dir / f"cut off.json.{suffix}").read_bytes()[:-4]
        )
        (input_dir / f"not packed.json.{suffix}").write_text(f"[{RECIPE_JSON}]")
    corrupt_files = [file.name for file in input_dir.iterdir()]
    (input_dir / "sound.json").write_text(
        '[{"id": "sound", "ingredients": ["salt", "oil"]}]'
    )
    return str(input_dir), corrupt_files


def assert_only_valid_file_loaded(store, corrupt_files):
    assert rows(store.read(recipe_store.RECIPES).select("recipe_id")) == [("sound",)]
    rejects_df = store.read(recipe_store.REJECTS).select("file_name", "reason")
    assert_same_rows(rejects_df, [(name, "broken_file") for name in corrupt_files])


def test_stream_continues_after_corrupt_files(spark, delivery, store):
    input_dir, corrupt_files = delivery
    ingest_recipe_files(
        Inbox(spark, input_dir, f"{store.root}/inbox").files(), store
    ).awaitTermination()
    assert_only_valid_file_loaded(store, corrupt_files)
