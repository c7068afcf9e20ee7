"""Queries that serve ingredient co-occurrence lookups and report unmatched ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from mirepoix.operators import cooccurrence, lookups
from mirepoix.operators.vocabulary import suggest_corrections
from mirepoix.plans.recipe_store import PAIRS
from mirepoix.queries import inputs
from mirepoix.scratch import materialize
from mirepoix.session import run_concurrently


def validate_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookup with its effective limit. ``fault`` names the field that failed validation, if any."""
    return lookups.validate_lookups(inputs.lookups(spark, data_dir)).drop(
        "requested_at"
    )


def filter_pairs_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs whose first key matches a valid lookup."""
    pairs = cooccurrence.count_pairs(inputs.keys(spark, data_dir))
    return lookups.filter_requested_pairs(
        pairs, lookups.add_lookup_keys(inputs.lookups(spark, data_dir))
    )


def ingredient_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each lookup's response from the stored pair table: its key and most frequent partners, or an error."""
    keyed_lookups, store = run_concurrently(
        spark,
        lambda: materialize(lookups.add_lookup_keys(inputs.lookups(spark, data_dir))),
        lambda: inputs.create_pair_store(spark, data_dir),
    )
    return lookups.build_responses(
        keyed_lookups, lookups.build_partner_lists(keyed_lookups, store.read(PAIRS))
    )


def top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened lookup results: one row per matched lookup and partner, up to the lookup's limit."""
    pairs = cooccurrence.count_pairs(inputs.keys(spark, data_dir))
    return lookups.flatten_answers(
        lookups.answer_lookups(inputs.lookups(spark, data_dir), pairs)
    )


def nest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a cacheable JSON response body for every key that has partners, using the default limit."""
    pairs = cooccurrence.count_pairs(inputs.keys(spark, data_dir))
    nested = lookups.nest_partners(
        cooccurrence.get_top_partners(pairs, lookups.DEFAULT_LIMIT)
    )
    return nested.select(
        "ingredient", to_json(struct("ingredient", "cooccurrence")).alias("response")
    )


def unknown_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lookup keys with no results, including the reason, request count and first and last request times."""
    key_stats = cooccurrence.compute_key_stats(inputs.keys(spark, data_dir))
    return lookups.unknown_lookups(inputs.lookups(spark, data_dir), key_stats)


def suggest_lookup_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each lookup key found in no recipe, suggest the nearest key that has partners, within edit distance 2."""
    key_stats = materialize(
        cooccurrence.compute_key_stats(inputs.keys(spark, data_dir))
    )
    unseen_keys = lookups.unknown_lookups(
        inputs.lookups(spark, data_dir), key_stats
    ).filter(col("reason") == "unseen")
    return suggest_corrections(unseen_keys, key_stats.filter("paired"))
