"""Queries for ingredient co-occurrence and the analyses derived from it."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, size

from mirepoix.functions.ingredients import KeyRule, plain_key
from mirepoix.operators import cooccurrence, graph, itemsets
from mirepoix.operators.communities import find_communities
from mirepoix.operators.recipes import keyed_only, get_distinct_recipe_keys
from mirepoix.operators.skew import prepare_lookup_table
from mirepoix.operators.suggestions import suggest_ingredients
from mirepoix.operators.uploads import upload_keys
from mirepoix.plans.recipe_store import PAIRS
from mirepoix.queries import inputs
from mirepoix.similarity import substitutes
from mirepoix.sources.tables import load_table

# Minimum support, as a fraction of all recipes, for frequent itemsets and common ingredients respectively.
FREQUENT_MIN_SUPPORT = Fraction(1, 200)
COMMON_MIN_SUPPORT = Fraction(1, 1000)
MAX_ITEMSET_SIZE = 4
MIN_CONFIDENCE = 0.5


def _build_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cooccurrence.count_pairs(inputs.keys(spark, data_dir))


def distinct_recipe_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated ingredient keys for each recipe."""
    return inputs.keys(spark, data_dir)


def pair_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ordered pairs of distinct keys that each recipe contributes to the pair table."""
    ordered_pairs = (count("*") * (count("*") - 1)).alias("ordered_pairs")
    return (
        inputs.keys(spark, data_dir)
        .groupBy("recipe_id")
        .agg(ordered_pairs)
        .filter(col("ordered_pairs") > 0)
    )


def cooccurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the pair table, which counts the recipes containing each ordered pair of keys."""
    return inputs.create_pair_store(spark, data_dir).read(PAIRS)


def top_partners_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently co-occurring ingredients for each ingredient."""
    return cooccurrence.get_top_partners(_build_pair_counts(spark, data_dir))


def basket_top_partners(
    spark: SparkSession, data_dir: str, key_rule: KeyRule = plain_key
) -> DataFrame:
    """Return the ten parts most often ordered with each part, normalizing part names with ``key_rule``."""
    parts = load_table(spark, data_dir, "part").select(
        "p_partkey", key_rule(col("p_name")).alias("normalized_key")
    )
    line_items = load_table(spark, data_dir, "lineitem").select(
        col("l_orderkey").alias("recipe_id"), "l_partkey"
    )
    keyed_lines = line_items.join(
        prepare_lookup_table(keyed_only(parts)), col("l_partkey") == col("p_partkey")
    )
    pairs = cooccurrence.count_pairs(get_distinct_recipe_keys(keyed_lines))
    return cooccurrence.get_top_partners(pairs).withColumnRenamed("ingredient", "item")


def pair_association_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence, lift and Jaccard similarity for pairs that occur in at least five recipes.

    These scores surface strong associations that staple ingredients would obscure in the raw counts.
    """
    return cooccurrence.compute_association_scores(
        inputs.keys(spark, data_dir), inputs.recipe_count(spark, data_dir)
    )


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs that occur in at least 0.5% of recipes, without building the full pair table.

    Only keys that meet the minimum support are paired. The number of such keys does not grow with the catalog, so
    the aggregation state stays as small as a sketch while the counts remain exact.
    """
    min_count = itemsets.min_support_count(
        inputs.recipe_count(spark, data_dir), FREQUENT_MIN_SUPPORT, at_least=1
    )
    pairs = cooccurrence.generate_recipe_pairs(
        cooccurrence.filter_frequent_keys(inputs.keys(spark, data_dir), min_count)
    )
    pair_counts = pairs.groupBy(*cooccurrence.PAIR_KEY).agg(
        count("*").alias("estimated_count")
    )
    return pair_counts.filter(col("estimated_count") >= min_count)


def _mine_frequent_itemsets(
    spark: SparkSession, data_dir: str, recipe_count: int
) -> DataFrame:
    min_count = itemsets.min_support_count(recipe_count, FREQUENT_MIN_SUPPORT)
    return itemsets.frequent_sets(
        inputs.keys(spark, data_dir), min_count, MAX_ITEMSET_SIZE
    )


def frequent_ingredient_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two to four keys that occur in at least 0.5% of recipes, with a minimum of five recipes."""
    frequent_itemsets = _mine_frequent_itemsets(
        spark, data_dir, inputs.recipe_count(spark, data_dir)
    ).filter(size("items") > 1)
    ingredients_col = array_join("items", ",").alias("ingredients")
    return frequent_itemsets.select(
        ingredients_col, size("items").alias("set_size"), "recipe_count"
    )


def ingredient_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate association rules from frequent itemsets, with a single consequent and at least 50% confidence."""
    recipe_count = inputs.recipe_count(spark, data_dir)
    rules = itemsets.generate_association_rules(
        _mine_frequent_itemsets(spark, data_dir, recipe_count),
        recipe_count,
        MIN_CONFIDENCE,
    )
    return rules.withColumn("antecedent", array_join("antecedent", ","))


def ingredient_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five substitutes per common ingredient: those with similar partners that rarely co-occur with it."""
    recipe_count = inputs.recipe_count(spark, data_dir)
    min_count = itemsets.min_support_count(recipe_count, COMMON_MIN_SUPPORT)
    return substitutes.find_ingredient_substitutes(
        inputs.keys(spark, data_dir), recipe_count, min_count
    )


def suggest_upload_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the ten additional ingredients that co-occur most often with each upload's ingredients."""
    return suggest_ingredients(
        upload_keys(inputs.uploads(spark, data_dir)),
        _build_pair_counts(spark, data_dir),
    )


def ingredient_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingredient centrality in the weighted co-occurrence graph using 20 PageRank iterations."""
    ranks = graph.pagerank(
        _build_pair_counts(spark, data_dir).toDF("source", "target", "weight")
    )
    return ranks.select("node", "degree", "strength", "score").toDF(
        "ingredient", "partner_count", "strength", "score"
    )


def ingredient_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the ingredient co-occurrence graph, labeling each with its smallest key."""
    communities = find_communities(
        _build_pair_counts(spark, data_dir).toDF("source", "target", "weight")
    )
    return communities.withColumnRenamed("node", "ingredient")
