"""Tests that recipes are indexed and counted without shuffling individual postings. All test data is synthetic."""

import pytest
from pyspark.sql.functions import lit
from mirepoix.plans.recipe_store import RECIPES
from mirepoix.similarity import posting_blocks
from mirepoix.similarity.index import SearchIndex
from tests.compare import assert_same_rows
from tests.measuring import measured
from tests.test_duplicate_search import FOODS, build_index

TEXTS = {
    f"r{i}": " ".join(FOODS[i % 90 :][:60] + FOODS[i % 90 :][:3]) for i in range(500)
}
POSTING_COUNT = 500 * 60


@pytest.fixture(autouse=True)
def several_shards(monkeypatch):
    monkeypatch.setattr(posting_blocks, "POSTINGS_PER_SHARD", POSTING_COUNT // 3)


def make_recipe_tables(spark, texts):
    lines_df = spark.createDataFrame(
        list(texts.items()), "recipe_id string, raw_text string"
    )
    return lines_df.select("recipe_id", lit("").alias("title")), lines_df


def test_builds_blocks_without_shuffling_individual_postings(spark):
    texts = TEXTS | {"blank": "", "null": None}
    index = SearchIndex.from_recipes(*make_recipe_tables(spark, texts))
    with measured(spark) as metrics:
        actual = index.blocks
    assert metrics["shuffleWriteRecords"] < POSTING_COUNT / 4
    expected = build_index(spark, texts).make_blocks()
    assert_same_rows(actual.documents, expected.documents.collect())
    assert_same_rows(actual.postings(), expected.postings().collect())
    max_weight_columns = "term", "shard", "max_weight"
    assert_same_rows(
        actual.blocks.select(*max_weight_columns),
        expected.blocks.select(*max_weight_columns).collect(),
    )
