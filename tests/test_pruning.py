"""Tests that similarity searches prune most candidate pairs and round scores consistently."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt
from mirepoix.queries import inputs
from mirepoix.scratch import materialize
from mirepoix.similarity import duplicates
from mirepoix.similarity.tfidf import normalize_weights
from mirepoix.similarity.vectors import COSINE


@pytest.fixture(scope="module")
def index(spark, training_dir):
    return inputs.index(spark, training_dir)


@pytest.fixture(scope="module")
def uploads(spark, training_dir):
    return inputs.uploads(spark, training_dir)


def test_upload_search_prunes_candidates_and_scores_few_pairs(index, uploads):
    counts_per_run = []
    for threshold in (0.0, 0.6):
        initial_counts = [counter.value for counter in index.work]
        duplicates.find_duplicates(uploads, index, floor=threshold)
        counts_per_run.append(
            [
                counter.value - initial
                for counter, initial in zip(index.work, initial_counts)
            ]
        )
    (candidates, scored), (candidates_with_threshold, scored_with_threshold) = (
        counts_per_run
    )
    assert (
        candidates_with_threshold < candidates < uploads.count() * index.model.size / 2
    )
    assert 2 * scored_with_threshold < scored < uploads.count() * index.model.size / 30


def test_normalized_dot_product_equals_cosine_similarity(index, uploads):
    entries_df = duplicates.vectorize_uploads(uploads, index.model)
    scored_pairs = index.score(
        entries_df,
        materialize(index.search(entries_df, 2).select("probe_id", "match_id")),
    ).collect()
    upload_norms, recipe_norms = (
        dict(
            normalize_weights(df)
            .groupBy("id")
            .agg(sqrt(F.sum(col("tfidf") ** 2)))
            .collect()
        )
        for df in (entries_df, index.postings)
    )
    cosines = [
        row.dot / upload_norms[row.probe_id] / recipe_norms[row.match_id]
        for row in scored_pairs
    ]
    assert cosines == pytest.approx([row.similarity for row in scored_pairs], abs=5e-5)


def test_half_up_rounding_matches_between_spark_and_numpy(spark):
    cosines = [1 / 32, 1 / 32 - 1e-16, 3 / 32, 0.031249]
    spark_scores = (
        spark.range(1)
        .select(*(COSINE.from_dot(lit(cosine), lit(1), lit(1)) for cosine in cosines))
        .first()
    )
    assert (
        list(spark_scores)
        == COSINE.from_cosine(np.array(cosines), 1, 1).tolist()
        == [0.0313, 0.0313, 0.0938, 0.0312]
    )
