"""Upserts and legacy table migration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from mirepoix.functions.text import empty_if_null
from mirepoix.operators.cooccurrence import PAIR_KEY, get_top_partners
from mirepoix.operators.lookups import DEFAULT_LIMIT, nest_partners
from mirepoix.operators.skew import prepare_lookup_table
from mirepoix.scratch import materialize


def upsert(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge two tables with unique ``keys``. An incoming row fully replaces the existing one, including with nulls.

    ``outcome`` records whether each row was 'kept', 'inserted' or 'replaced'.
    """
    values = struct(*[name for name in existing.columns if name not in keys])
    old, new = col("old"), col("new")
    outcome = (
        when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("replaced")
    )
    return (
        existing.select(*keys, values.alias("old"))
        .join(incoming.select(*keys, values.alias("new")), list(keys), "full")
        .select(*keys, coalesce(new, old).alias("row"), outcome.alias("outcome"))
        .select(*keys, "row.*", "outcome")
    )


def clean_legacy_pairs(legacy_pairs: DataFrame) -> DataFrame:
    """Drop rows with a null key or count from a legacy pair table and deduplicate, keeping the highest count."""
    non_null_pairs = legacy_pairs.withColumnRenamed("count", "pair_count").dropna(
        subset=[*PAIR_KEY, "pair_count"]
    )
    return non_null_pairs.groupBy(*PAIR_KEY).agg(
        F.max("pair_count").cast("bigint").alias("pair_count")
    )


def diff_pairs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the pairs that were 'added', 'removed' or 'changed' between two pair tables."""
    old_count = col("old_count")
    new_count = col("new_count")
    change_type = (
        when(old_count.isNull(), "added")
        .when(new_count.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        old.withColumnRenamed("pair_count", "old_count")
        .join(new.withColumnRenamed("pair_count", "new_count"), PAIR_KEY, "full")
        .filter(~old_count.eqNullSafe(new_count))
        .select(*PAIR_KEY, old_count, new_count, change_type.alias("change_type"))
    )


def backfill_keys(lines: DataFrame) -> DataFrame:
    """Add ``normalized_key`` to a legacy line table that lacks it, copying ``canonical_name`` if present."""
    if "normalized_key" in lines.columns:
        return lines
    legacy_name = (
        col("canonical_name") if "canonical_name" in lines.columns else lit(None)
    )
    return lines.withColumn("normalized_key", legacy_name.cast("string"))


def map_names_to_keys(lines: DataFrame) -> DataFrame:
    """Compute the distribution of lines over keys for each curated ``canonical_name``. Null names and keys become ''."""
    name_key_counts = materialize(
        lines.groupBy(
            *[
                empty_if_null(name).alias(name)
                for name in ("canonical_name", "normalized_key")
            ]
        ).agg(
            count("*").alias("line_count"),
            count_distinct("recipe_id").alias("recipe_count"),
        )
    )
    name_totals = name_key_counts.groupBy("canonical_name").agg(
        F.sum("line_count").alias("name_lines")
    )
    return (
        name_key_counts.join(prepare_lookup_table(name_totals), "canonical_name")
        .withColumn("name_share", col("line_count") / col("name_lines"))
        .drop("name_lines")
    )


def summarize_ingredients(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return line, recipe and partner counts and the top ten partners per ``normalized_key`` or ``ingredient_a``."""
    usage = lines.dropna(subset="normalized_key").groupBy(
        col("normalized_key").alias("ingredient")
    )
    usage = usage.agg(
        count("*").alias("line_count"),
        count_distinct("recipe_id").alias("recipe_count"),
    )
    partner_counts = pairs.groupBy(col("ingredient_a").alias("ingredient")).agg(
        count("*").alias("partner_count")
    )
    partner_summary = partner_counts.join(
        nest_partners(get_top_partners(pairs, DEFAULT_LIMIT)), "ingredient"
    )
    summary = usage.join(partner_summary, "ingredient", "full").fillna(0)
    return summary.withColumn("cooccurrence", coalesce("cooccurrence", array()))
