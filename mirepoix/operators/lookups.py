"""Validate ingredient co-occurrence lookups and build their responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    format_string,
    lit,
    posexplode,
    struct,
    when,
)

from mirepoix.functions.ingredients import KeyRule, ingredient_key
from mirepoix.functions.text import empty_if_null
from mirepoix.operators.cooccurrence import get_top_partners
from mirepoix.operators.ranking import collect_ordered_list
from mirepoix.operators.skew import (
    prepare_lookup_table,
    prepare_lookup_table_with_metrics,
)
from mirepoix.scratch import materialize

DEFAULT_LIMIT = 10
MAX_LIMIT = 50

# Client-facing error types and message.
VALIDATION_ERROR = "ValidationError"
NOT_FOUND_ERROR = "IngredientNotFoundError"
NOT_FOUND_DETAIL = "No co-occurrences found for ingredient: '%s'"


def deduplicate_requests(log: DataFrame) -> DataFrame:
    """Deduplicate an at-least-once request log, keeping every malformed line. Supports streaming DataFrames."""
    return log.dropDuplicates(
        [name for name in ("query_id", "place") if name in log.columns]
    )


def log_column_or_null(requests: DataFrame, name: str) -> Column:
    """Return a log-only column (``line`` or ``problem``), or null if the requests came from a table."""
    return (col(name) if name in requests.columns else lit(None).cast("string")).alias(
        name
    )


def validate_lookups(lookups: DataFrame) -> DataFrame:
    """Fill the default ``result_limit`` and add ``fault``: the name of the first invalid field, or null."""
    limit = coalesce("result_limit", lit(DEFAULT_LIMIT))
    invalid_field = (
        when(log_column_or_null(lookups, "problem").isNotNull(), "line")
        .when(empty_if_null("ingredient") == "", "ingredient")
        .when(~limit.between(1, MAX_LIMIT), "result_limit")
    )
    return lookups.withColumns({"result_limit": limit, "fault": invalid_field})


def add_lookup_keys(
    lookups: DataFrame, key_rule: KeyRule = ingredient_key
) -> DataFrame:
    """Validate lookups, move the raw text to ``typed`` and set ``ingredient`` to the normalized key if valid."""
    validated = validate_lookups(lookups).withColumnRenamed("ingredient", "typed")
    return validated.withColumn(
        "ingredient", when(col("fault").isNull(), key_rule(col("typed")))
    )


def filter_requested_pairs(pairs: DataFrame, lookups: DataFrame) -> DataFrame:
    """Keep the pairs whose first key matches an ``ingredient`` in ``lookups``.

    The key range is pushed down to the scan, so a single lookup reads only the relevant part of each file.
    """
    ingredient_a = col("ingredient_a")
    requested_keys = lookups.select(col("ingredient").alias("ingredient_a")).distinct()
    requested_keys, min_key, max_key = prepare_lookup_table_with_metrics(
        requested_keys, F.min(ingredient_a), F.max(ingredient_a)
    )
    return pairs.filter(ingredient_a.between(min_key or "", max_key or "")).join(
        requested_keys, "ingredient_a", "left_semi"
    )


def nest_partners(ranked_partners: DataFrame) -> DataFrame:
    """Collect ranked partners into one ordered ``cooccurrence`` array per ingredient."""
    entry = struct(col("partner").alias("ingredient"), col("pair_count").alias("count"))
    return ranked_partners.groupBy("ingredient").agg(
        collect_ordered_list("partner_rank", entry).alias("cooccurrence")
    )


def answer_lookups(
    lookups: DataFrame, pairs: DataFrame, key_rule: KeyRule = ingredient_key
) -> DataFrame:
    """Return one response per lookup, containing either its key and top partners or an error.

    Partners are ranked once per distinct key, then truncated to each lookup's limit.
    """
    keyed_lookups = materialize(add_lookup_keys(lookups, key_rule))
    return build_responses(keyed_lookups, build_partner_lists(keyed_lookups, pairs))


def build_partner_lists(keyed_lookups: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build a list of the top ``MAX_LIMIT`` partners for each requested key."""
    return prepare_lookup_table(
        nest_partners(
            get_top_partners(filter_requested_pairs(pairs, keyed_lookups), MAX_LIMIT)
        )
    )


def build_responses(
    keyed_lookups: DataFrame, partner_lists: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Build responses to keyed lookups from lists of up to ``MAX_LIMIT`` partners per ingredient."""
    is_invalid = col("fault").isNotNull()
    is_found = col("cooccurrence").isNotNull()
    partners = when(
        is_found, F.slice("cooccurrence", 1, col("result_limit"))
    ).otherwise(array())
    return keyed_lookups.join(partner_lists, "ingredient", "left").select(
        "query_id",
        when(is_found, col("ingredient")).alias("ingredient"),
        partners.alias("cooccurrence"),
        when(is_invalid, VALIDATION_ERROR)
        .when(~is_found, NOT_FOUND_ERROR)
        .alias("error_type"),
        when(~is_invalid & ~is_found, format_string(NOT_FOUND_DETAIL, "typed")).alias(
            "detail"
        ),
        *extra_columns,
    )


def split_answers_and_errors(
    keyed_lookups: DataFrame, partner_lists: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split responses into successful answers and errors with their ``error_type``, ``detail`` and ``line``."""
    error_message = coalesce(
        log_column_or_null(keyed_lookups, "problem"),
        concat(lit("Invalid field: "), "fault"),
    ).alias("complaint")
    responses = materialize(
        build_responses(
            keyed_lookups,
            partner_lists,
            error_message,
            log_column_or_null(keyed_lookups, "line"),
        )
    )
    is_error = col("error_type").isNotNull()
    detail = coalesce("detail", "complaint").alias("detail")
    answers = responses.filter(~is_error).select(
        "query_id", "ingredient", "cooccurrence"
    )
    return answers, responses.filter(is_error).select(
        "query_id", "error_type", detail, "line"
    )


def flatten_answers(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per successful lookup and partner."""
    entries = responses.select(
        "query_id", "ingredient", posexplode("cooccurrence").alias("index", "entry")
    )
    return entries.select(
        "query_id",
        (col("index") + 1).alias("partner_rank"),
        "ingredient",
        col("entry.ingredient").alias("partner"),
        col("entry.count").alias("pair_count"),
    )


def get_valid_lookup_keys(
    lookups: DataFrame, key_rule: KeyRule = ingredient_key
) -> DataFrame:
    """Return valid lookups with their normalized keys, using '' when the text yields no key."""
    valid_lookups = add_lookup_keys(lookups, key_rule).filter(col("fault").isNull())
    return valid_lookups.withColumn("ingredient", empty_if_null("ingredient"))


def unknown_lookups(
    lookups: DataFrame, key_stats: DataFrame, key_rule: KeyRule = ingredient_key
) -> DataFrame:
    """Summarize requested keys with no results, given the known ingredients and ``paired`` flags in ``key_stats``.

    The reason is 'no_key' for text without a key, 'alone' for a key without partners and otherwise 'unseen'.
    """
    lookup_stats = (
        get_valid_lookup_keys(lookups, key_rule)
        .groupBy("ingredient")
        .agg(
            count("*").alias("lookup_count"),
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
            F.min("typed").alias("example_text"),
        )
    )
    paired = col("paired")
    reason = (
        when(col("ingredient") == "", "no_key")
        .when(paired.isNull(), "unseen")
        .when(~paired, "alone")
    )
    return (
        lookup_stats.join(key_stats, "ingredient", "left")
        .select(
            "ingredient",
            reason.alias("reason"),
            "lookup_count",
            "first_at",
            "last_at",
            "example_text",
        )
        .filter(col("reason").isNotNull())
    )
