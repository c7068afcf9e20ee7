"""Tests that InvertedIndex, built directly from text, matches SearchIndex and shuffles less. All data is synthetic."""

import pytest
from mirepoix.similarity import index as index_module
from mirepoix.similarity import posting_blocks
from mirepoix.similarity.index import InvertedIndex, SearchIndex
from tests.compare import assert_same_rows
from tests.measuring import measured
from tests.test_duplicate_search import brute_force, make_catalogue, search

EDGE_CASE_TEXTS = {
    "blank": "",
    "null": None,
    "marks": " ,-/:`{ ",
    "wide": "ＳＡＬＴ crème 1½ İz\tz9\n",
    "é": "a" + " a" * 70_000,
}


def make_recipe_tables(spark, texts):
    titles = [
        (recipe_id, [None, "", "Pie", "pie", "Éclair"][i % 5])
        for i, recipe_id in enumerate([*texts, "bare"])
    ]
    lines_df = spark.createDataFrame(
        [*texts.items(), ("orphan", "salt")], "recipe_id string, raw_text string"
    )
    return spark.createDataFrame(titles, "recipe_id string, title string"), lines_df


@pytest.mark.parametrize(
    "texts", [make_catalogue(300) | EDGE_CASE_TEXTS, {"blank": ""}, {}]
)
def test_model_blocks_and_documents_match_search_index(spark, monkeypatch, texts):
    monkeypatch.setattr(posting_blocks, "_shard_count", lambda _: 3)
    inverted, baseline = (
        index_cls.from_recipes(*make_recipe_tables(spark, texts))
        for index_cls in (InvertedIndex, SearchIndex)
    )
    assert inverted.model.size == baseline.model.size
    assert_same_rows(
        inverted.model.frequencies.table, baseline.model.frequencies.table.collect()
    )
    assert_same_rows(inverted.blocks.documents, baseline.blocks.documents.collect())
    assert sorted(inverted.blocks.blocks.collect()) == sorted(
        baseline.blocks.blocks.collect()
    )


def test_oversized_recipe_is_excluded_from_shard_task(spark, monkeypatch):
    monkeypatch.setattr(index_module, "MAX_BYTES_PER_TASK", 1_000)
    assert_same_rows(
        InvertedIndex.from_recipes(*make_recipe_tables(spark, EDGE_CASE_TEXTS)).heavy(),
        [("é",)],
    )


def test_shuffles_fewer_bytes_than_search_index(spark):
    tables = make_recipe_tables(spark, make_catalogue(3_000))
    shuffle_bytes = []
    for index_cls in (InvertedIndex, SearchIndex):
        with measured(spark) as metrics:
            index_cls.from_recipes(*tables).blocks.blocks.count()
        shuffle_bytes.append(metrics["shuffleWriteBytes"])
    assert shuffle_bytes[0] < 0.8 * shuffle_bytes[1]


def test_computes_postings_from_requested_recipes_only(spark):
    tables = make_recipe_tables(spark, make_catalogue(3_000) | EDGE_CASE_TEXTS)
    inverted, baseline = (
        index_cls.from_recipes(*tables) for index_cls in (InvertedIndex, SearchIndex)
    )
    ids_df = spark.createDataFrame(
        [
            (recipe_id,)
            for recipe_id in ("r7", "r7", "bare", "orphan", *EDGE_CASE_TEXTS)
        ],
        "match_id string",
    )
    with measured(spark) as metrics:
        postings_df = inverted.postings_of(ids_df, "match_id")
    assert_same_rows(postings_df, baseline.postings_of(ids_df, "match_id").collect())
    assert metrics["shuffleWriteRecords"] < 100
