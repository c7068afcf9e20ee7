"""Tests for code paths specific to large or skewed data, triggered by lowering the size limits."""

import random

import pytest
from pyspark.sql.functions import col, count, explode, lit, spark_partition_id

from mirepoix.operators import cooccurrence
from mirepoix.similarity import (
    blocks,
    index,
    search,
    vectors,
)
from mirepoix.similarity.tfidf import count_terms
from tests.catalog import run_queries
from tests.compare import assert_same_rows
from tests.naive.basics import first
from tests.naive.duplicates import Corpus, compute_cosine_scores


def run_with_limits(limits, spark, data_dir, query_names):
    with pytest.MonkeyPatch.context() as patch:
        for (module, name), value in limits.items():
            patch.setattr(module, name, value)
        return run_queries(spark, data_dir, query_names)


def test_skewed_cell_splits_into_bounded_blocks_covering_each_pair_once(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "CELL_ENTRIES", 3_500)
    df = spark.range(900).withColumns(
        dict.fromkeys(("row", "probe_id", "match_id"), col("id"))
    )
    cells_df = df.withColumns(
        {"weights": lit([1.0] * 3), "cell": explode(lit(["salt", "sugar", "flour"]))}
    )
    blocked_df = blocks.CellLayout.measure(blocks.visits(cells_df)).place(df)
    block_sizes = (
        blocked_df.groupBy("block").agg(count("probe_id"), count("match_id")).collect()
    )
    assert max(max(probes, members) for _, probes, members in block_sizes) < 140
    assert sum(probes * members for _, probes, members in block_sizes) == 900 * 900


def test_oversized_cells_split_on_additional_terms_without_losing_matches(
    spark, monkeypatch
):
    rng = random.Random(3)
    texts = {
        n: " ".join(
            rng.choices([f"w{word}" for word in range(14)], k=rng.randint(1, 9))
        )
        for n in range(700)
    }
    max_block_counts = []
    original_measure = blocks.CellLayout.measure

    def record_max_blocks(visits):
        layout = original_measure(visits)
        max_block_counts.append(layout.most_blocks)
        return layout

    monkeypatch.setattr(blocks, "CELL_ENTRIES", 400)
    monkeypatch.setattr(blocks.CellLayout, "measure", record_max_blocks)
    df = spark.createDataFrame(list(texts.items()), ["id", "text"])
    search_index = index.SearchIndex.from_counts(
        count_terms(df), df.select("id", lit(0).alias("tie"))
    )
    matches_df = search_index.near_duplicate_texts(0.8, 9).select(
        "probe_id", "match_rank", "match_id", "similarity"
    )
    unit_vectors = Corpus(texts).vectors
    expected = [
        (probe, rank, match, -score)
        for probe, scores in compute_cosine_scores(
            unit_vectors, unit_vectors, 0.8
        ).items()
        for rank, (score, match) in first(
            ((-score, match) for match, score in scores.items() if match != probe), 9
        )
    ]
    assert_same_rows(matches_df, expected)
    assert max_block_counts[-1] < max_block_counts[0] / 3


def test_large_recipe_pairs_are_distributed_across_partitions(spark):
    keys_df = spark.range(3_000).select(
        lit("huge").alias("recipe_id"), col("id").cast("string").alias("ingredient")
    )
    partition_sizes = [
        row[1]
        for row in cooccurrence.generate_recipe_pairs(keys_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 3_000 * 2_999 // 2
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)
