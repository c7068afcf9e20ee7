"""Two sparse vector layouts and the similarity measures used to compare vectors.

*Entries* have one row per ``id`` and ``term``, with its ``weight`` and the term's document frequency ``df``.
*Vectors* have one row per ``id``, with ``terms`` and ``weights`` in ascending document frequency order, and ``mass``:
the squared L2 norm, including the weights of terms that were pruned because they cannot match anything.

A record with more than ``MAX_TERMS`` terms is split across several rows, each flagged as ``wide``.
"""

from __future__ import annotations

from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
)

from mirepoix.operators.skew import (
    hash_bucket,
    prepare_lookup_table,
    prepare_lookup_table_with_metrics,
    repartition_by_row_count,
)
from mirepoix.scratch import materialize_with_metrics

MAX_TERMS = 16_384

# Round scores half up to four decimal places. The epsilon covers halves that fall short due to floating-point error.
_ROUNDING_SCALE = 10_000
_ROUNDING_OFFSET = 0.5 + 1e-9


def round_scores(scores: np.ndarray) -> np.ndarray:
    return np.floor(scores * _ROUNDING_SCALE + _ROUNDING_OFFSET) / _ROUNDING_SCALE


class SimilarityMeasure(Protocol):
    """A similarity measure, with the bounds a search uses to prune candidate pairs."""

    def from_dot(self, dot: Column, left_mass: Column, right_mass: Column) -> Column:
        """Compute the similarity from dot product and squared norm columns."""

    def from_cosine(
        self, cosine: np.ndarray, left_mass: np.ndarray, right_mass: np.ndarray
    ) -> np.ndarray:
        """Convert a block of cosine values to similarities."""

    def overlap(self, threshold: Column) -> Column:
        """Return the fraction of its squared norm that a vector needs on shared terms to reach ``threshold``."""

    def least_cosine(self, threshold: np.ndarray) -> np.ndarray:
        """Return the minimum cosine of two vectors whose similarity reaches ``threshold``."""


class Cosine:
    """Cosine similarity, compared and reported at four decimal places."""

    def from_dot(self, dot: Column, left_mass: Column, right_mass: Column) -> Column:
        return (
            floor(
                dot / sqrt(left_mass * right_mass) * _ROUNDING_SCALE + _ROUNDING_OFFSET
            )
            / _ROUNDING_SCALE
        )

    def from_cosine(
        self, cosine: np.ndarray, left_mass: np.ndarray, right_mass: np.ndarray
    ) -> np.ndarray:
        return round_scores(cosine)

    def overlap(self, threshold: Column) -> Column:
        return threshold * threshold

    def least_cosine(self, threshold: np.ndarray) -> np.ndarray:
        return threshold


class Jaccard:
    """Jaccard similarity (intersection over union) for sets, represented as vectors whose weights are all 1."""

    def from_dot(self, dot: Column, left_mass: Column, right_mass: Column) -> Column:
        return dot / (left_mass + right_mass - dot)

    def from_cosine(
        self, cosine: np.ndarray, left_mass: np.ndarray, right_mass: np.ndarray
    ) -> np.ndarray:
        intersection = np.rint(cosine * np.sqrt(left_mass) * np.sqrt(right_mass))
        return intersection / (left_mass + right_mass - intersection)

    def overlap(self, threshold: Column) -> Column:
        return threshold

    def least_cosine(self, threshold: np.ndarray) -> np.ndarray:
        return 2 * threshold / (1 + threshold)


COSINE = Cosine()
JACCARD = Jaccard()


def compute_squared_norms(entries: DataFrame) -> DataFrame:
    """Compute each id's ``mass`` (squared L2 norm) and ``size`` (number of terms)."""
    return entries.groupBy("id").agg(
        F.sum(col("weight") * col("weight")).alias("mass"), F.count("*").alias("size")
    )


def pack(entries: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate entries into vectors. ``records`` has the ``mass`` and ``size`` of each id, plus any extra columns."""
    records, max_size = materialize_with_metrics(records, F.max("size"))
    is_wide = col("size") > MAX_TERMS
    grouped = entries.groupBy("id")
    if (max_size or 0) > MAX_TERMS:
        num_slices = coalesce(ceil(col("size") / MAX_TERMS), lit(1))
        with_size = entries.join(
            prepare_lookup_table(records.filter(is_wide).select("id", "size")),
            "id",
            "left",
        )
        grouped = with_size.groupBy("id", hash_bucket("term", num_slices))
    return (
        grouped.agg(
            sort_array(collect_list(struct("df", "term", "weight"))).alias("listed")
        )
        .select(
            "id",
            col("listed.term").alias("terms"),
            col("listed.weight").alias("weights"),
        )
        .join(records.withColumn("wide", is_wide).drop("size"), "id")
    )


def find_oversized_ids(entries: DataFrame) -> DataFrame | None:
    """Return the ``id`` of each record with more than ``MAX_TERMS`` terms, or None if there are none."""
    ids, count = prepare_lookup_table_with_metrics(
        entries.groupBy("id").count().filter(col("count") > MAX_TERMS), F.count("*")
    )
    return ids.select("id") if count else None


def build_search_vectors(
    entries: DataFrame,
    tie_breakers: DataFrame | None = None,
    skewed_ids: DataFrame | None = None,
    entry_count: int = 0,
) -> DataFrame:
    """Build vectors whose ``terms`` are 64-bit hashes, dropping terms that occur in only one vector.

    ``tie_breakers`` maps each ``id`` to its ``tie`` value. Entries of ``skewed_ids`` are spread across tasks. If
    ``entry_count`` is given, the partition count scales with the input to keep task size bounded.
    """
    if tie_breakers is None:
        tie_breakers = entries.selectExpr("id", "0 AS tie").filter("false")
    entries = entries.selectExpr("id", "df", "xxhash64(term) AS term", "weight")
    sorted_entries = expr(
        "sort_array(collect_list(struct(df, term, weight)) FILTER (WHERE df > 1)) AS listed"
    )
    rows = entries.unionByName(tie_breakers, allowMissingColumns=True)
    non_skewed = repartition_by_row_count(
        rows if skewed_ids is None else rows.join(skewed_ids, "id", "left_anti"),
        entry_count,
        "id",
    )
    vectors = non_skewed.groupBy("id").agg(
        sorted_entries, expr("sum(weight * weight) AS mass"), expr("max(tie) AS tie")
    )
    vectors = vectors.filter("mass IS NOT NULL").selectExpr(
        "*", f"size(listed) > {MAX_TERMS} AS wide"
    )
    if skewed_ids is not None:
        entries = entries.join(skewed_ids, "id", "left_semi")
        with_stats = entries.join(
            prepare_lookup_table(
                compute_squared_norms(entries).join(tie_breakers, "id", "left")
            ),
            "id",
        )
        slices = with_stats.groupBy(
            "id", "mass", "tie", hash_bucket("term", ceil(col("size") / MAX_TERMS))
        ).agg(sorted_entries)
        vectors = vectors.unionByName(
            slices.withColumn("wide", lit(True)).select(vectors.columns)
        )
    return vectors.selectExpr(
        "* EXCEPT (listed)", "listed.term AS terms", "listed.weight AS weights"
    )


def explode_vectors(vectors: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode vectors into one row per entry, with ``keep_cols`` followed by ``term`` and ``weight``."""
    entries = vectors.select(
        *keep_cols, "weights", posexplode("terms").alias("index", "term")
    )
    return entries.withColumn("weight", col("weights")[col("index")]).drop(
        "weights", "index"
    )
