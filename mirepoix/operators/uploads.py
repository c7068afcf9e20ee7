"""Validate recipes uploaded for a duplicate check and format their matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    explode,
    lit,
    struct,
    when,
)

from mirepoix.functions.ingredients import KeyRule, ingredient_key
from mirepoix.operators.lookups import VALIDATION_ERROR, log_column_or_null
from mirepoix.operators.ranking import collect_ordered_list
from mirepoix.scratch import materialize


def _first_missing_field() -> Column:
    """Return the name of the first required field missing from an upload, or null if there is none."""
    ingredients = col("recipe.ingredients")
    return (
        when(col("recipe").isNull(), "recipe")
        .when(col("recipe.name").isNull(), "recipe.name")
        .when(ingredients.isNull(), "recipe.ingredients")
        .when(
            exists(ingredients, lambda item: item["name"].isNull()),
            "recipe.ingredients.name",
        )
        .when(
            exists(ingredients, lambda item: item["quantity"].isNull()),
            "recipe.ingredients.quantity",
        )
    )


def _validation_error_message(uploads: DataFrame) -> Column:
    return coalesce(
        log_column_or_null(uploads, "problem"),
        concat(lit("Field required: "), _first_missing_field()),
    )


def get_valid_uploads(uploads: DataFrame) -> DataFrame:
    """Return valid uploads, with ``recipe`` flattened to its ``name`` and the names of its ``ingredients``."""
    recipe_columns = {
        "name": col("recipe.name"),
        "ingredients": col("recipe.ingredients.name"),
    }
    return (
        uploads.filter(_validation_error_message(uploads).isNull())
        .withColumns(recipe_columns)
        .drop("recipe", "line", "problem", "place")
    )


def invalid_uploads(uploads: DataFrame) -> DataFrame:
    """Return ``query_id``, ``error_type``, ``detail`` and ``line`` for uploads that fail validation."""
    error_columns = (
        lit(VALIDATION_ERROR).alias("error_type"),
        _validation_error_message(uploads).alias("detail"),
        log_column_or_null(uploads, "line"),
    )
    return uploads.select("query_id", *error_columns).dropna(subset="detail")


def upload_keys(
    valid_uploads: DataFrame, key_rule: KeyRule = ingredient_key
) -> DataFrame:
    """Return one row per ``query_id`` and distinct ``ingredient`` key. The result is materialised."""
    lines = valid_uploads.select("query_id", explode("ingredients").alias("raw_text"))
    return materialize(
        lines.select("query_id", key_rule(col("raw_text")).alias("ingredient"))
        .dropna()
        .distinct()
    )


def nest_duplicates(valid_uploads: DataFrame, matches: DataFrame) -> DataFrame:
    """Collect each valid upload's matches into a ``duplicates`` array ordered by rank, empty if nothing matched."""
    match_struct = struct(col("title").alias("name"), "similarity")
    match_lists = matches.groupBy("query_id").agg(
        collect_ordered_list("match_rank", match_struct).alias("duplicates")
    )
    return valid_uploads.join(match_lists, "query_id", "left").select(
        "query_id", coalesce("duplicates", array()).alias("duplicates")
    )
