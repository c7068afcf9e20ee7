"""Ingredient vocabulary statistics, alias candidates and spelling suggestions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from mirepoix.functions.ingredients import ALIASES, apply_aliases
from mirepoix.operators.cooccurrence import (
    symmetrize_pairs,
    count_keys,
    generate_recipe_pairs,
)
from mirepoix.operators.edit_distance import edit_distance_join
from mirepoix.operators.recipes import keyed_only, get_distinct_recipe_keys
from mirepoix.scratch import materialize


def ingredient_frequency(lines: DataFrame, total_recipes: int) -> DataFrame:
    """Return each key's recipe, line and spelling counts, most frequent spelling and share of ``total_recipes``."""
    keyed_lines = materialize(keyed_only(lines)).withColumnRenamed(
        "normalized_key", "ingredient"
    )
    spelling_stats = (
        keyed_lines.groupBy("ingredient", "raw_text")
        .count()
        .groupBy("ingredient")
        .agg(
            F.sum("count").alias("line_count"),
            count("*").alias("spelling_count"),
            F.min(struct(-col("count"), "raw_text"))["raw_text"].alias("common_text"),
        )
    )
    return (
        count_keys(keyed_lines.select("recipe_id", "ingredient").distinct())
        .join(spelling_stats, "ingredient")
        .withColumn("recipe_share", col("recipe_count") / total_recipes)
    )


def estimate_key_cardinalities(lines: DataFrame) -> DataFrame:
    """Estimate each key's distinct co-occurring ingredients and spellings, with a standard error of 1.6%.

    Tasks shuffle one bounded-size sketch per key instead of the pair table. A theta sketch keeps the smallest hashes
    of a set, so it is exact up to 4,096 values and is unaffected by input order or duplicates.
    """

    def estimate_distinct(column: str) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(xxhash64(column), 12))

    keyed_lines = materialize(
        keyed_only(lines).withColumn("raw_text", xxhash64("raw_text"))
    )
    pairs = symmetrize_pairs(
        generate_recipe_pairs(get_distinct_recipe_keys(keyed_lines))
    )
    partner_counts = pairs.groupBy(col("ingredient_a").alias("ingredient")).agg(
        estimate_distinct("ingredient_b").alias("partners")
    )
    return (
        keyed_lines.groupBy(col("normalized_key").alias("ingredient"))
        .agg(estimate_distinct("raw_text").alias("estimated_spellings"))
        .join(partner_counts, "ingredient", "left")
        .select(
            "ingredient",
            coalesce("partners", lit(0)).alias("estimated_partners"),
            "estimated_spellings",
        )
    )


def compute_alias_coverage(
    recipe_keys: DataFrame, aliases: Mapping[str, str] = ALIASES
) -> DataFrame:
    """Return each key with its alias and its recipe counts before and after aliases are applied."""
    aliased_key = apply_aliases(col("ingredient"), aliases)
    merged_counts = (
        recipe_keys.select("recipe_id", aliased_key.alias("aliased_key"))
        .filter(col("aliased_key").isin(list(aliases.values())))
        .groupBy("aliased_key")
        .agg(count_distinct("recipe_id").alias("merged"))
    )
    return (
        count_keys(recipe_keys)
        .withColumn("aliased_key", aliased_key)
        .join(merged_counts, "aliased_key", "left")
        .select(
            col("ingredient").alias("normalized_key"),
            "aliased_key",
            "recipe_count",
            coalesce("merged", "recipe_count").alias("merged_recipe_count"),
        )
    )


def alias_candidates(key_counts: DataFrame, min_length: int = 5) -> DataFrame:
    """For each key, find the most frequent key at edit distance 1 that appears in more recipes."""
    long_keys = materialize(
        key_counts.filter(length("ingredient") >= min_length).select(
            "ingredient", "recipe_count"
        )
    )
    fuzzy_matches = edit_distance_join(
        long_keys,
        "ingredient",
        long_keys.toDF("target", "target_recipe_count"),
        "target",
        1,
    )
    return (
        fuzzy_matches.filter(col("target_recipe_count") > col("recipe_count"))
        .groupBy("ingredient", "recipe_count")
        .agg(
            F.min(
                struct(-col("target_recipe_count"), "target", "target_recipe_count")
            ).alias("best")
        )
        .select("ingredient", "best.target", "recipe_count", "best.target_recipe_count")
    )


def suggest_corrections(
    unknown_keys: DataFrame, key_counts: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the nearest key for each unknown one, breaking ties by frequency; null if none is in ``max_distance``."""
    unknown_keys = materialize(unknown_keys.select("ingredient"))
    candidates = key_counts.select(
        col("ingredient").alias("suggestion"), "recipe_count"
    )
    best_matches = (
        edit_distance_join(
            unknown_keys, "ingredient", candidates, "suggestion", max_distance
        )
        .groupBy("ingredient")
        .agg(
            F.min(struct("edit_distance", -col("recipe_count"), "suggestion")).alias(
                "best"
            )
        )
    )
    return unknown_keys.join(best_matches, "ingredient", "left").select(
        "ingredient", "best.suggestion", "best.edit_distance"
    )
