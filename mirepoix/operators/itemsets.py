"""Frequent itemset and association rule mining over ingredients.

MLlib's FP-growth has no limit on itemset size, so one popular 30-ingredient recipe would produce a billion itemsets.
This module builds itemsets level by level instead (Apriori-style), extending only the frequent ones.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
)

from mirepoix.operators.cooccurrence import count_keys
from mirepoix.operators.skew import broadcast_if_small, prepare_lookup_table
from mirepoix.scratch import materialize


def min_support_count(
    total_recipes: int, min_support: Fraction, at_least: int = 5
) -> int:
    """Convert the ``min_support`` fraction to a recipe count, rounded up and no lower than ``at_least``."""
    return max(at_least, math.ceil(total_recipes * min_support))


def frequent_sets(keys: DataFrame, min_recipes: int, max_size: int) -> DataFrame:
    """Find all sorted itemsets (``items``) of size 1 to ``max_size`` with ``recipe_count`` at least ``min_recipes``.

    Each recipe is pruned to its frequent keys, of which there are at most (rows of ``keys``) / ``min_recipes``.
    Recipes that are identical after pruning are merged into one weighted basket.
    """
    frequent_items = prepare_lookup_table(
        count_keys(keys).filter(col("recipe_count") >= min_recipes)
    )
    levels = [frequent_items.select(array("ingredient").alias("items"), "recipe_count")]
    candidates = materialize(
        keys.join(frequent_items, "ingredient", "left_semi")
        .groupBy("recipe_id")
        .agg(sort_array(collect_list("ingredient")).alias("basket"))
        .groupBy("basket")
        .agg(count("*").alias("recipes"), lit(-1).alias("last"))
    )
    item_columns = []
    for size in range(1, max_size + 1):
        item_columns.append(f"item_{size}")
        candidates = (
            candidates.select(
                "*", posexplode("basket").alias("index", item_columns[-1])
            )
            .filter(col("index") > col("last"))
            .select("basket", "recipes", col("index").alias("last"), *item_columns)
        )
        if size > 1:
            counts = candidates.groupBy(*item_columns).agg(
                F.sum("recipes").alias("recipe_count")
            )
            frequent = prepare_lookup_table(
                counts.filter(col("recipe_count") >= min_recipes)
            )
            levels.append(
                frequent.select(array(*item_columns).alias("items"), "recipe_count")
            )
            candidates = candidates.join(frequent, item_columns, "left_semi")
    return materialize(reduce(DataFrame.unionByName, levels))


def generate_association_rules(
    itemsets: DataFrame, total_recipes: int, min_confidence: float
) -> DataFrame:
    """Generate rules with an ``antecedent`` itemset and a single ``consequent`` key from frequent ``itemsets``."""
    counts = broadcast_if_small(itemsets)
    confidence = col("recipe_count") / col("antecedent_count")
    return (
        itemsets.filter(F.size("items") > 1)
        .withColumn("consequent", explode("items"))
        .withColumns(
            {
                "antecedent": array_remove("items", col("consequent")),
                "alone": array("consequent"),
            }
        )
        .join(counts.toDF("antecedent", "antecedent_count"), "antecedent")
        .filter(confidence >= min_confidence)
        .join(counts.toDF("alone", "consequent_count"), "alone")
        .select(
            "antecedent",
            "consequent",
            "recipe_count",
            confidence.alias("confidence"),
            (confidence / (col("consequent_count") / total_recipes)).alias("lift"),
        )
    )
