"""Find ingredient substitutes: ingredients with similar co-occurrence profiles that rarely appear together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from mirepoix.operators.cooccurrence import (
    PAIR_KEY,
    filter_frequent_keys,
    count_keys,
    count_pairs,
    with_key_counts,
)
from mirepoix.scratch import materialize
from mirepoix.similarity.search import find_top_matches_excluding
from mirepoix.similarity.vectors import compute_squared_norms, pack


def find_ingredient_substitutes(
    ingredient_keys: DataFrame, total_recipes: int, min_recipes: int, k: int = 5
) -> DataFrame:
    """Return the top ``k`` substitutes for each ingredient key that appears in at least ``min_recipes`` recipes.

    A key's profile is its co-occurrence counts with those frequent keys, and candidates are ranked by the cosine
    similarity of their profiles. Pairs that co-occur at least as often as expected by chance across ``total_recipes``
    (lift >= 1) are complements rather than substitutes, and are excluded.
    """
    frequent_keys = filter_frequent_keys(ingredient_keys, min_recipes)
    pairs = materialize(
        with_key_counts(count_pairs(frequent_keys), count_keys(frequent_keys))
    )
    pair_count, count_a, count_b = (
        col(name).cast("decimal(18)") for name in ("pair_count", "count_a", "count_b")
    )
    complementary_pairs = (
        pairs.filter(pair_count * total_recipes >= count_a * count_b)
        .select(PAIR_KEY)
        .toDF("probe_id", "match_id")
    )
    entries = pairs.select(*PAIR_KEY, "count_b", pair_count.cast("double")).toDF(
        "id", "term", "df", "weight"
    )
    profiles = pack(entries, compute_squared_norms(entries).withColumn("tie", lit(0)))
    return (
        find_top_matches_excluding(profiles, complementary_pairs, k)
        .select("probe_id", "match_rank", "match_id", "similarity")
        .toDF("ingredient", "substitute_rank", "substitute", "similarity")
    )
