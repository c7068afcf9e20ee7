"""Test the corpus queries against their reference SQL, run in DuckDB on the sample tables."""

import duckdb
import pytest

from mirepoix.llm import queries, queries_sql
from tests.llm.corpora import sort_rows


@pytest.mark.parametrize(
    "name", ["top_scoring_embeddings", "repeated_passages", "near_duplicate_groups"]
)
def test_query_matches_reference_sql(spark, training_dir, name):
    conn = duckdb.connect()
    for table in ("documents", "embeddings"):
        conn.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{training_dir}/{table}.parquet'"
        )
    actual = getattr(queries, name)(spark, training_dir)
    expected = conn.sql(getattr(queries_sql, name.upper()))
    assert actual.columns == expected.columns
    assert sort_rows(actual) == sort_rows(expected.fetchall())
