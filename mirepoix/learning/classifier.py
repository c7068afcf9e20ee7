"""Duplicate classifier for (upload, stored recipe) pairs, trained on moderator labels."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    lit,
    size,
    try_divide,
)

from mirepoix.convergence import warn_unsettled
from mirepoix.functions.text import tokens
from mirepoix.similarity.duplicates import vectorize_uploads
from mirepoix.similarity.index import SearchIndex


def build_pair_features(
    pairs_df: DataFrame, valid_uploads_df: DataFrame, index: SearchIndex
) -> DataFrame:
    """Return ``query_id``, ``recipe_id`` and ``features`` for each distinct pair, using only the two texts.

    The features are cosine similarity, the fraction of each text's squared TF-IDF weight that falls on shared terms,
    and the Jaccard similarity of the title tokens.
    """
    upload_weight = col("probe_weight")
    recipe_weight = col("match_weight")
    products = {
        "cosine": upload_weight * recipe_weight,
        "upload_covered": upload_weight * upload_weight,
        "recipe_covered": recipe_weight * recipe_weight,
    }
    overlaps_df = (
        index.shared_terms(vectorize_uploads(valid_uploads_df, index.model), pairs_df)
        .groupBy("probe_id", "match_id")
        .agg(*[F.sum(product).alias(name) for name, product in products.items()])
    )
    title_jaccard = try_divide(
        size(array_intersect("name", "title")), size(array_union("name", "title"))
    )
    features = array(
        *[coalesce(feature, lit(0.0)) for feature in (*products, title_jaccard)]
    )
    return (
        pairs_df.join(overlaps_df, ["probe_id", "match_id"], "left")
        .join(
            valid_uploads_df.select("query_id", "name"),
            col("probe_id") == col("query_id"),
        )
        .join(index.documents.select("id", "tie"), col("match_id") == col("id"))
        .withColumns({"name": tokens(col("name")), "title": tokens(col("tie"))})
        .select("query_id", col("id").alias("recipe_id"), features.alias("features"))
    )


def predict_duplicate_probability(
    train_df: DataFrame, examples_df: DataFrame, max_iterations: int = 100
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add a duplicate ``probability`` column to ``examples_df``.

    Both inputs need a ``features`` column, and ``train_df`` also needs the ``is_duplicate`` label. If ``train_df`` is
    empty, every probability is 0.5.
    """
    if train_df.isEmpty():
        return examples_df.withColumn("probability", lit(0.5))
    vector = array_to_vector(col("features"))
    labelled_df = train_df.select(
        vector.alias("vector"), col("is_duplicate").cast("double").alias("label")
    )
    model = LogisticRegression(
        featuresCol="vector", regParam=0.01, maxIter=max_iterations, tol=1e-4
    ).fit(labelled_df)
    if model.summary.totalIterations >= max_iterations:
        warn_unsettled("The duplicate classifier", max_iterations)
    predictions_df = model.transform(examples_df.withColumn("vector", vector))
    return predictions_df.select(
        *examples_df.columns,
        vector_to_array(col("probability"))[1].alias("probability"),
    )
