"""Test that indexing scales by adding partitions of bounded size without changing results. All texts are synthetic."""

import pytest
from pyspark.sql.functions import explode, lit
from mirepoix.operators import skew
from mirepoix.similarity import posting_blocks, tfidf
from mirepoix.similarity.index import SearchIndex
from tests.compare import assert_same_rows
from tests.test_duplicate_search import make_catalogue


def max_partition_size(df):
    return max(
        df.rdd.mapPartitions(lambda partition: [sum(1 for _ in partition)]).collect()
    )


def build_recipe_index(spark, num_recipes):
    lines_df = spark.createDataFrame(
        list(make_catalogue(num_recipes).items()), "recipe_id string, raw_text string"
    )
    return SearchIndex.from_recipes(
        lines_df.select("recipe_id", lit("").alias("title")), lines_df
    )


def test_term_counting_has_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr(tfidf, "TEXT_BYTES_PER_TASK", 6_000)
    assert max_partition_size(build_recipe_index(spark, 3_000).postings) < 1_500


def test_building_and_reading_posting_blocks_has_bounded_partition_size(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1_000)
    monkeypatch.setattr(posting_blocks, "POSTINGS_PER_SHARD", 1_000)
    block_index = build_recipe_index(spark, 3_000).make_blocks()
    assert max_partition_size(block_index.blocks.select(explode("slots"))) < 2_000
    assert max_partition_size(block_index.postings()) < 2_000


def test_recipe_numbering_has_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1_000)
    monkeypatch.setattr(posting_blocks, "POSTINGS_PER_SHARD", 1_000)
    assert (
        max_partition_size(build_recipe_index(spark, 3_000).make_blocks().documents)
        < 700
    )


def test_bulk_postings_lookup_has_bounded_partition_size(spark, monkeypatch):
    index = build_recipe_index(spark, 3_000)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1_000)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    postings_df = index.postings_of(index.documents, "id")
    assert postings_df.count() == index.model.frequencies.total
    assert max_partition_size(postings_df) < 1_500


def test_shared_terms_join_has_bounded_partition_size(spark, monkeypatch):
    index = build_recipe_index(spark, 3_000)
    postings_df = index.postings_of(index.documents, "id")
    pairs_df = index.documents.selectExpr("id AS probe_id", "id AS match_id")
    expected = index.shared_terms(postings_df, pairs_df).collect()
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2_000)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    shared_terms_df = index.shared_terms(postings_df, pairs_df)
    assert_same_rows(shared_terms_df, expected)
    assert max_partition_size(shared_terms_df) < 1_500
