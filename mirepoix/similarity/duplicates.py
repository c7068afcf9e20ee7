"""Duplicate recipe detection for uploads and the catalogue, and its evaluation against moderator reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    min_by,
    percentile_approx,
    sequence,
    try_divide,
    when,
)

from mirepoix.functions.text import build_document_text
from mirepoix.operators.graph import connected_components
from mirepoix.operators.skew import prepare_lookup_table
from mirepoix.scratch import materialize
from mirepoix.similarity.index import SearchIndex
from mirepoix.similarity.search import find_best_earlier_match
from mirepoix.similarity.tfidf import IdfModel, count_terms, document_frequency
from mirepoix.similarity.vectors import compute_squared_norms, pack

TOP_MATCHES = 5
DUPLICATE_THRESHOLD = 0.8

# Maps generic search result columns to the names used when matching uploads against recipes.
UPLOAD_COLUMN_MAPPING = {
    "probe_id": "query_id",
    "match_id": "recipe_id",
    "tie": "title",
}
MATCH_COLUMNS = ("query_id", "match_rank", "recipe_id", "title", "similarity")


def _count_upload_terms(uploads: DataFrame) -> DataFrame:
    return count_terms(
        uploads.select(
            "query_id", build_document_text(col("name"), col("ingredients"))
        ).toDF("id", "text")
    )


def vectorize_uploads(uploads: DataFrame, model: IdfModel) -> DataFrame:
    """Materialise TF-IDF weights for each valid upload's name and ingredient names, excluding quantities."""
    return materialize(model.weigh(_count_upload_terms(uploads)))


def match_uploads(
    uploads: DataFrame, index: SearchIndex, k: int = TOP_MATCHES, floor: float = 0.0
) -> DataFrame:
    """Return the same matches as :func:`find_duplicates`, plus a ``shared_tokens`` count."""
    matches = index.search(
        index.weigh(_count_upload_terms(uploads)), k, floor
    ).withColumnsRenamed(UPLOAD_COLUMN_MAPPING)
    return matches.select(*MATCH_COLUMNS, col("shared").alias("shared_tokens"))


def find_duplicates(
    uploads: DataFrame, index: SearchIndex, k: int = TOP_MATCHES, floor: float = 0.0
) -> DataFrame:
    """Return the top ``k`` indexed recipes for each valid upload, ranked by TF-IDF cosine similarity, title and id.

    Matches with a similarity below ``floor`` are excluded. A higher ``floor`` prunes more candidates.
    """
    return match_uploads(uploads, index, k, floor).drop("shared_tokens")


def explain_duplicates(
    uploads: DataFrame, index: SearchIndex, k: int = TOP_MATCHES
) -> DataFrame:
    """Break down each :func:`find_duplicates` match by shared ``token`` and its ``contribution`` to the score."""
    upload_terms = vectorize_uploads(uploads, index.model)
    shared_terms = index.shared_terms(
        upload_terms, materialize(index.search(upload_terms, k))
    )
    return shared_terms.withColumnsRenamed(UPLOAD_COLUMN_MAPPING).select(
        *MATCH_COLUMNS,
        col("term").alias("token"),
        col("probe_weight").alias("upload_weight"),
        col("match_weight").alias("recipe_weight"),
        (col("probe_weight") * col("match_weight")).alias("contribution"),
    )


def daily_score_percentiles(
    uploads: DataFrame,
    best_matches: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Compute approximate percentiles of best-match similarity per upload date. Unmatched uploads score 0."""
    score = coalesce("similarity", lit(0.0))
    quantiles = percentile_approx(
        score, [percentile / 100 for percentile in percentiles], accuracy=10_000
    )
    return (
        uploads.join(best_matches, "query_id", "left")
        .groupBy(col("uploaded_at").cast("date").alias("upload_date"))
        .agg(
            count("*").alias("upload_count"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("scores"),
        )
        .select(
            "upload_date",
            "upload_count",
            explode("scores").alias("percentile", "similarity"),
        )
        .select("upload_date", "percentile", "upload_count", "similarity")
    )


def find_repeated_uploads(
    uploads: DataFrame, model: IdfModel, threshold: float = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Find each upload's most similar earlier upload at or above ``threshold``, preferring the earliest on ties."""
    upload_terms = vectorize_uploads(uploads, model)
    # Weights come from the catalogue, but document frequency among the uploads is more effective for pruning.
    shared_terms = prepare_lookup_table(
        document_frequency(upload_terms).filter(col("df") > 1)
    )
    upload_times = uploads.select("query_id", "uploaded_at").toDF("id", "tie")
    vectors = pack(
        upload_terms.drop("df").join(shared_terms, "term"),
        compute_squared_norms(upload_terms).join(upload_times, "id"),
    )
    return find_best_earlier_match(vectors, threshold).select(
        col("probe_id").alias("query_id"),
        col("match_id").alias("earlier_query_id"),
        "similarity",
    )


def duplicate_clusters(
    headers: DataFrame, index: SearchIndex, threshold: float = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Cluster recipes by connected component of duplicates, marking the first loaded in each as ``is_kept``."""
    components = connected_components(index.links(threshold)).toDF(
        "recipe_id", "component"
    )
    recipes = headers.select("recipe_id", "load_order")
    clusters = (
        components.join(recipes, "recipe_id")
        .groupBy("component")
        .agg(
            min_by("recipe_id", "load_order").alias("cluster_id"),
            count("*").alias("cluster_size"),
        )
    )
    cluster_id = coalesce("cluster_id", "recipe_id")
    return recipes.join(
        components.join(prepare_lookup_table(clusters), "component"),
        "recipe_id",
        "left",
    ).select(
        "recipe_id",
        cluster_id.alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
        (cluster_id == col("recipe_id")).alias("is_kept"),
    )


def usable_reviews(
    reviews: DataFrame, uploads: DataFrame, index: SearchIndex
) -> DataFrame:
    """Materialise the reviews that have an ``is_duplicate`` label and refer to a valid upload and an indexed recipe."""
    return materialize(
        reviews.filter(col("is_duplicate").isNotNull())
        .join(uploads, "query_id", "left_semi")
        .join(
            index.documents.select(col("id").alias("recipe_id")),
            "recipe_id",
            "left_semi",
        )
    )


def get_distinct_reviewed_pairs(reviews: DataFrame) -> DataFrame:
    """Materialise the distinct upload and recipe pairs in usable reviews as ``probe_id`` and ``match_id``."""
    return materialize(
        reviews.select("query_id", "recipe_id").toDF("probe_id", "match_id").distinct()
    )


def score_reviews(
    reviews: DataFrame, uploads: DataFrame, index: SearchIndex
) -> DataFrame:
    """Add the ``similarity`` between the upload and the recipe to each usable review."""
    scores = index.score(
        vectorize_uploads(uploads, index.model), get_distinct_reviewed_pairs(reviews)
    ).drop("dot")
    return reviews.join(
        prepare_lookup_table(scores.withColumnsRenamed(UPLOAD_COLUMN_MAPPING)),
        ["query_id", "recipe_id"],
    )


def calibrate_threshold(scored_reviews: DataFrame, step_pct: int = 5) -> DataFrame:
    """Compute the confusion matrix, precision and recall of duplicate detection at each threshold up to 100%.

    Reviews are pre-aggregated by score (at most 10,001 distinct values), so only the counts are expanded per threshold.
    """
    histogram = scored_reviews.groupBy("similarity", "is_duplicate").count()
    zero_count_row = scored_reviews.sparkSession.range(1).select(
        lit(0.0), lit(False), lit(0)
    )
    thresholds = explode(sequence(lit(step_pct), lit(100), lit(step_pct)))
    is_flagged = col("similarity") >= col("threshold_pct") / 100
    is_duplicate = col("is_duplicate")
    outcomes = {
        "true_positives": is_flagged & is_duplicate,
        "false_positives": is_flagged & ~is_duplicate,
        "false_negatives": ~is_flagged & is_duplicate,
        "true_negatives": ~is_flagged & ~is_duplicate,
    }
    true_positives = col("true_positives")
    return (
        histogram.union(zero_count_row)
        .withColumn("threshold_pct", thresholds)
        .groupBy("threshold_pct")
        .agg(
            *[
                F.sum(when(cond, col("count")).otherwise(0)).alias(name)
                for name, cond in outcomes.items()
            ]
        )
        .withColumn(
            "precision_rate",
            try_divide(true_positives, true_positives + col("false_positives")),
        )
        .withColumn(
            "recall_rate",
            try_divide(true_positives, true_positives + col("false_negatives")),
        )
    )
