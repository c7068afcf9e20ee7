"""Check exact queries against a brute-force reference on edge-case data and equivalent SQL on sample data."""

import re
from pathlib import Path

import duckdb
import pytest

from tests.catalog import QUERIES, SQL, run_queries, get_selected_names
from tests.compare import assert_same_rows
from tests.naive import NaiveReference, naive

EXACT_QUERIES = [name for name in QUERIES if hasattr(NaiveReference, name)]


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    return run_queries(spark, odd_dir, get_selected_names(request))


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return run_queries(spark, sample_dir, get_selected_names(request))


@pytest.fixture(scope="module")
def sample_database(sample_dir):
    connection = duckdb.connect()
    for table_path in Path(sample_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
        )
    return connection


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_brute_force_on_edge_cases(odd_results, odd_dir, name):
    expected = list(getattr(naive(odd_dir), name)())
    assert expected, "the odd tables must give this query something to do"
    assert_same_rows(odd_results[name].result(), expected)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(sample_results, sample_database, name):
    rows = sample_results[name].result()
    expected = sample_database.sql(SQL[name])
    assert_same_rows(rows, expected.fetchall())
    assert all(list(row.asDict()) == expected.columns for row in rows[:1])


def test_every_non_exact_query_has_a_quality_test():
    tested_queries = re.findall(
        r'results\["(\w+)"\]', Path(__file__).with_name("test_quality.py").read_text()
    )
    assert set(QUERIES) == {*EXACT_QUERIES, *tested_queries}
