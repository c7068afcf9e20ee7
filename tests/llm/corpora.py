"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "size",
    "start",
    "score",
    "spans",
    "digest",
    "identity",
    "pieces",
    "partition",
    "home",
    "whole",
    "span",
)

EDGE_CASE_DOCS = [
    (None, "a text whose id is missing"),
    (None, "another text whose id is missing too"),
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one row twice over with seven words"),
    (9004, "one row twice over with seven words"),
    (9005, "one id with this text"),
    (9005, "One ID with a different text"),
    (
        -9006,
        "naïve\u00a0café 😀 \x00 漢字 İ ﬁn\u2003x  two  blanks\n\nit's 12,5 <|endoftext|> end ",
    ),
    (2**62, "x" * 3000),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, num_words: int, vocabulary: int = 2000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and duplications."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"e{rng.randrange(40)}"], [], [words[index]] * 2]
        )
    return words


def with_conflicting_columns(table: pa.Table) -> pa.Table:
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return table


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text``, string ``extra_cols`` and ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *((name, pa.string()) for name in ("text", *extra_cols)),
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(with_conflicting_columns(table)).repartition(
        3, "doc_id"
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
