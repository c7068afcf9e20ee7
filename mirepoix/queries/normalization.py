"""Queries for ingredient key normalization, its intermediate steps and the resulting vocabulary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, split

from mirepoix.functions import ingredients
from mirepoix.operators import vocabulary
from mirepoix.operators.cooccurrence import count_keys
from mirepoix.operators.graph import resolve_pointer_chains
from mirepoix.operators.recipes import keyed_only
from mirepoix.queries import inputs

_RAW_TEXT = "raw_text"


def _transform_distinct_lines(
    spark: SparkSession, data_dir: str, output_col: Column
) -> DataFrame:
    """Evaluate ``output_col`` for each distinct scraped ingredient line and include the line's occurrence count."""
    lines = (
        inputs.load_scraped_recipes(spark, data_dir)
        .select(explode("ingredients").alias(_RAW_TEXT))
        .dropna()
    )
    return (
        lines.groupBy(_RAW_TEXT)
        .agg(count("*").alias("line_count"))
        .select(_RAW_TEXT, output_col, "line_count")
    )


def normalize_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored line with its normalized key, which is null if the line contains no ingredient."""
    return inputs.lines(spark, data_dir)


def filter_keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored lines with a non-null normalized key."""
    return keyed_only(inputs.lines(spark, data_dir))


def fold_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each distinct line: apply NFKC, convert to lowercase and replace '&' with 'and'."""
    return _transform_distinct_lines(
        spark, data_dir, ingredients.normalize_text(col(_RAW_TEXT)).alias("folded")
    )


def strip_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each distinct line and remove bracketed text, quantities and units."""
    stripped = ingredients.strip_measures(ingredients.normalize_text(col(_RAW_TEXT)))
    return _transform_distinct_lines(spark, data_dir, stripped.alias("stripped"))


def strip_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove measures, preparation and size words, and punctuation from each distinct line; empty results are null."""
    cleaned = ingredients.null_if_empty(
        ingredients.clean_ingredient_text(col(_RAW_TEXT))
    )
    return _transform_distinct_lines(spark, data_dir, cleaned.alias("cleaned"))


def clean_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each distinct line and keep only its words, including measure words; empty results are null."""
    words = ingredients.null_if_empty(
        ingredients.clean_punctuation(ingredients.normalize_text(col(_RAW_TEXT)))
    )
    return _transform_distinct_lines(spark, data_dir, words.alias("words"))


def singularize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the singular form and occurrence count of each multi-character word in the cleaned lines."""
    return (
        strip_descriptors(spark, data_dir)
        .select(explode(split("cleaned", " ")).alias("word"), "line_count")
        .filter(length("word") > 1)
        .groupBy("word")
        .agg(F.sum("line_count").alias("occurrences"))
        .select(
            "word",
            ingredients.singularize(col("word")).alias("singular"),
            "occurrences",
        )
    )


def apply_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key with its alias and its recipe counts before and after merging aliases."""
    return vocabulary.compute_alias_coverage(inputs.keys(spark, data_dir))


def ingredient_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipe, line and spelling counts for each key, along with its most common spelling."""
    lines = inputs.load_unordered_lines(spark, data_dir)
    return vocabulary.ingredient_frequency(lines, inputs.recipe_count(spark, data_dir))


def approx_distinct_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct partner and spelling counts per key using sketches, without building the pair table."""
    return vocabulary.estimate_key_cardinalities(
        inputs.load_unordered_lines(spark, data_dir)
    )


def alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases for typo and stemming variants by finding a more frequent key at edit distance 1."""
    return vocabulary.alias_candidates(count_keys(inputs.keys(spark, data_dir)))


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve alias candidates transitively to their final keys, so the mapping can be applied in a single pass."""
    alias_edges = alias_candidates(spark, data_dir).withColumnRenamed(
        "ingredient", "node"
    )
    return resolve_pointer_chains(alias_edges).toDF("ingredient", "final_key", "hops")
