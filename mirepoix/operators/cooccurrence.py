"""Ingredient co-occurrence counts and association scores.

The input is a table of *key sets*: one row per ``recipe_id`` and distinct ``ingredient``. The result is the *pair
table*: ``ingredient_a``, ``ingredient_b`` and ``pair_count``, with both directions of every pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from mirepoix.operators.ranking import top_k
from mirepoix.operators.skew import (
    hash_bucket,
    prepare_lookup_table,
    prepare_lookup_table_with_metrics,
)
from mirepoix.session import estimate_task_count

PAIR_KEY = ["ingredient_a", "ingredient_b"]

# Recipes with more keys than this are split into slices to distribute pair generation across tasks.
KEYS_PER_SLICE = 256
_PAIRS_PER_TASK = 10_000_000


def _build_pair_tiles(keys: DataFrame, is_new: Column) -> DataFrame:
    """Build tiles that pair the ``left`` keys with the ``old`` and ``new`` keys, one per recipe or slice pair."""
    key_lists = (
        collect_list(when(~is_new, col("ingredient"))).alias("old"),
        collect_list(when(is_new, col("ingredient"))).alias("new"),
    )

    def build_unsliced_tiles(recipe_keys: DataFrame) -> DataFrame:
        return (
            recipe_keys.groupBy("recipe_id")
            .agg(*key_lists)
            .withColumn("left", col("new"))
        )

    slice_counts = keys.groupBy("recipe_id").agg(
        ceil(count("*") / KEYS_PER_SLICE).alias("slices")
    )
    large_recipes, tile_count = prepare_lookup_table_with_metrics(
        slice_counts.filter(col("slices") > 1), F.sum(col("slices") ** 2)
    )
    if not tile_count:
        return build_unsliced_tiles(keys)
    slices = (
        keys.join(large_recipes, "recipe_id")
        .groupBy(
            "recipe_id",
            "slices",
            hash_bucket("ingredient", col("slices")).alias("slice"),
        )
        .agg(*key_lists)
    )
    replicated_slices = slices.select(
        "recipe_id",
        col("new").alias("left"),
        explode(sequence(lit(0), col("slices") - 1)).alias("slice"),
    )
    num_partitions = estimate_task_count(
        keys.sparkSession, tile_count * KEYS_PER_SLICE**2, _PAIRS_PER_TASK
    )
    tiles = replicated_slices.join(slices, ["recipe_id", "slice"]).repartition(
        num_partitions, "left", "slice"
    )
    return build_unsliced_tiles(
        keys.join(large_recipes, "recipe_id", "left_anti")
    ).unionByName(tiles.drop("slice", "slices"))


def generate_recipe_pairs(keys: DataFrame, is_new: Column | None = None) -> DataFrame:
    """Generate each recipe's distinct key pairs, with the smaller key first.

    If ``is_new`` is given, only generate pairs in which at least one key meets that condition.
    """
    first, second = col("first"), col("second")
    return (
        _build_pair_tiles(keys, lit(True) if is_new is None else is_new)
        .select(
            "recipe_id",
            size("old").alias("old_keys"),
            concat("old", "new").alias("right"),
            "left",
        )
        .select("recipe_id", "old_keys", "right", explode("left").alias("first"))
        .select(
            "recipe_id",
            "old_keys",
            "first",
            posexplode("right").alias("index", "second"),
        )
        .filter((col("index") < col("old_keys")) | (first < second))
        .select(
            "recipe_id",
            least(first, second).alias("ingredient_a"),
            greatest(first, second).alias("ingredient_b"),
        )
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit both directions of each pair in a single pass."""
    a = col("ingredient_a")
    b = col("ingredient_b")
    both_directions = array(
        struct(a, b), struct(b.alias("ingredient_a"), a.alias("ingredient_b"))
    )
    return pairs.select(
        inline(both_directions),
        *[name for name in pairs.columns if name not in PAIR_KEY],
    )


def count_pairs(keys: DataFrame, is_new: Column | None = None) -> DataFrame:
    """Build the pair table, or the delta from keys matching ``is_new``. Only one direction is counted and shuffled."""
    return symmetrize_pairs(
        generate_recipe_pairs(keys, is_new)
        .groupBy(*PAIR_KEY)
        .agg(count("*").alias("pair_count"))
    )


def count_pairs_excluding(keys: DataFrame, excluded_recipes: DataFrame) -> DataFrame:
    """Build the pair table and add ``kept_count``, each pair's count without ``excluded_recipes``."""
    excluded_keys = keys.join(
        prepare_lookup_table(excluded_recipes.select("recipe_id")),
        "recipe_id",
        "left_semi",
    )
    excluded_counts = count_pairs(excluded_keys).withColumnRenamed(
        "pair_count", "dropped"
    )
    kept_count = col("pair_count") - coalesce("dropped", lit(0))
    return (
        count_pairs(keys)
        .join(excluded_counts, PAIR_KEY, "left")
        .withColumn("kept_count", kept_count)
        .drop("dropped")
    )


def count_keys(keys: DataFrame) -> DataFrame:
    """Return the ``recipe_count`` of each ``ingredient``."""
    return keys.groupBy("ingredient").agg(count("*").alias("recipe_count"))


def get_top_partners(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent partners of each ingredient, breaking ties by ascending key."""
    ranked = top_k(
        pairs, "ingredient_a", [desc("pair_count"), "ingredient_b"], k, "partner_rank"
    )
    return ranked.select(
        col("ingredient_a").alias("ingredient"),
        "partner_rank",
        col("ingredient_b").alias("partner"),
        "pair_count",
    )


def compute_key_stats(keys: DataFrame) -> DataFrame:
    """Compute each ingredient's ``recipe_count`` and whether it is ``paired`` with another, without generating pairs."""
    single_key_recipes = keys.groupBy("recipe_id").count().filter(col("count") == 1)
    return (
        keys.join(prepare_lookup_table(single_key_recipes), "recipe_id", "left")
        .groupBy("ingredient")
        .agg(
            count("*").alias("recipe_count"),
            bool_or(col("count").isNull()).alias("paired"),
        )
    )


def with_key_counts(pairs: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Add ``count_a`` and ``count_b``, the recipe counts of a pair's two keys."""
    counts = prepare_lookup_table(key_counts.select("ingredient", "recipe_count"))
    with_count_a = pairs.join(counts.toDF("ingredient_a", "count_a"), "ingredient_a")
    return with_count_a.join(counts.toDF("ingredient_b", "count_b"), "ingredient_b")


def filter_frequent_keys(keys: DataFrame, min_recipes: int) -> DataFrame:
    """Keep only the keys that appear in at least ``min_recipes`` recipes."""
    frequent_keys = (
        count_keys(keys).filter(col("recipe_count") >= min_recipes).select("ingredient")
    )
    return keys.join(prepare_lookup_table(frequent_keys), "ingredient", "left_semi")


def compute_association_scores(
    keys: DataFrame, total_recipes: int, min_count: int = 5
) -> DataFrame:
    """Compute confidence, lift and Jaccard similarity for pairs that appear in at least ``min_count`` recipes."""
    frequent_keys = filter_frequent_keys(keys, min_count)
    pairs = count_pairs(frequent_keys).filter(col("pair_count") >= min_count)
    pair_count, count_a, count_b = (
        col(name).cast("double") for name in ("pair_count", "count_a", "count_b")
    )
    return with_key_counts(pairs, count_keys(frequent_keys)).select(
        *PAIR_KEY,
        "pair_count",
        (pair_count / count_a).alias("confidence"),
        (pair_count * total_recipes / (count_a * count_b)).alias("lift"),
        (pair_count / (count_a + count_b - pair_count)).alias("jaccard"),
    )
