"""Test failure handling, strict mode and idempotency of loads and migrations. The malformed files are synthetic."""

import json

import pytest
from pyspark.sql.functions import col
from mirepoix.operators.recipes import get_file_records
from mirepoix.plans import migrations, recipe_store
from mirepoix.plans.recipe_store import LINES, PAIRS, RECIPES, REJECTS
from mirepoix.similarity.index import SearchIndex
from tests.compare import rows

SOUP = {"id": "1", "title": "Soup", "ingredients": ["1 onion", "salt"]}
SOUP_DUPLICATE = {"id": "1", "title": "Other", "ingredients": ["Salt", "2 leeks"]}
PAIR_SCHEMA = "ingredient_a string, ingredient_b string, pair_count bigint"


def files(spark, **contents):
    file_rows = [
        (name, content if isinstance(content, str) else json.dumps(content))
        for name, content in contents.items()
    ]
    return spark.createDataFrame(file_rows, "file_name string, content string")


def test_rejected_records_are_stored_with_raw_text(spark, store):
    report = recipe_store.refresh_from_files(
        store, files(spark, a=[SOUP, {"id": 7}], b="[{")
    )
    assert report.first() == (1, 2, 1, 2, 2, 2, 2)
    assert rows(store.read(REJECTS)) == [
        ("a", 1, "id", '{"id":7}'),
        ("b", None, "broken_file", "[{"),
    ]


@pytest.mark.parametrize(
    ("columns", "values", "key"),
    [
        ("raw_text string", ("salt",), None),
        ("raw_text string, canonical_name string", ("salt", " Salt"), " Salt"),
        (
            "raw_text string, canonical_name string, normalized_key string",
            ("salt", "Salt", None),
            None,
        ),
    ],
)
def test_backfill_depends_on_existing_schema_and_is_idempotent(
    spark, store, columns, values, key
):
    with store.transaction() as txn:
        txn.replace(LINES, spark.createDataFrame([values], columns))
    assert migrations.backfill_key_column(store).first().normalized_key == key
    version = store.version()
    assert migrations.backfill_key_column(store).first().normalized_key == key
    assert store.version() == version


def test_legacy_pairs_are_merged_once_and_only_if_present(spark, store):
    with store.transaction() as txn:
        txn.replace(PAIRS, spark.createDataFrame([("a", "b", 1)], PAIR_SCHEMA))
    assert rows(migrations.merge_legacy_pairs(store)) == [("a", "b", 1, "current")]
    with store.transaction() as txn:
        txn.replace(
            migrations.LEGACY_PAIRS,
            spark.createDataFrame([("a", "b", 9), ("b", "a", 3)], PAIR_SCHEMA),
        )
    inserted_counts = [
        migrations.merge_legacy_pairs(store).filter(col("source") == "legacy").count()
        for _ in range(2)
    ]
    assert (inserted_counts, store.version(), rows(store.read(PAIRS))) == (
        [1, 0],
        3,
        [("a", "b", 1), ("b", "a", 3)],
    )
