"""Cluster similar recipes in a catalogue that has no categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from mirepoix.learning import dense
from mirepoix.operators.skew import (
    join_lookup,
    prepare_lookup_table,
    repartition_by_row_count,
)
from mirepoix.scratch import materialize
from mirepoix.similarity.index import SearchIndex
from mirepoix.similarity.tfidf import normalize_weights

_NUM_HASH_FEATURES = 4096


def cluster_documents(
    index: SearchIndex, k: int = 20, max_iterations: int = 100
) -> DataFrame:
    """Return ``id``, ``cluster_no`` and cosine ``similarity`` to the centroid for each document with at least one term.

    K-means runs on hashed features, so centroid size is independent of vocabulary size. The reported similarity is
    exact.
    """
    num_postings = index.model.frequencies.total
    postings_df = repartition_by_row_count(index.postings, num_postings, "id")
    features_df = materialize(dense.hash_features(postings_df, _NUM_HASH_FEATURES))
    nearest_df = dense.nearest_centres(
        features_df,
        dense.fit_centres(features_df, _NUM_HASH_FEATURES, k, max_iterations),
        1,
        ["id"],
    )
    assignments_df = prepare_lookup_table(
        nearest_df.select("id", col("centres")[0].alias("cluster_no"))
    )
    weights_df = normalize_weights(postings_df).join(assignments_df, "id")
    centroids_df = materialize(
        weights_df.groupBy("cluster_no", "term").agg(F.sum("weight").alias("centre"))
    )
    norms_df = centroids_df.groupBy("cluster_no").agg(
        sqrt(F.sum(col("centre") * col("centre"))).alias("length")
    )
    return (
        join_lookup(weights_df, num_postings, centroids_df, ["cluster_no", "term"])
        .groupBy("id", "cluster_no")
        .agg(F.sum(col("weight") * col("centre")).alias("dot"))
        .join(prepare_lookup_table(norms_df), "cluster_no")
        .select("id", "cluster_no", (col("dot") / col("length")).alias("similarity"))
    )
