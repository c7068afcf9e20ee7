"""Shared helpers that load and prepare the input tables for queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mirepoix.operators import recipes
from mirepoix.operators.capacity import get_latest_flights, with_capacity
from mirepoix.operators.lookups import deduplicate_requests
from mirepoix.operators.uploads import invalid_uploads, get_valid_uploads
from mirepoix.plans.index_store import write_index
from mirepoix.plans.recipe_store import write_pair_table
from mirepoix.scratch import materialize, scratch_path
from mirepoix.session import run_concurrently
from mirepoix.similarity.index import InvertedIndex, SearchIndex
from mirepoix.sources.deliveries import restore_files
from mirepoix.sources.store import Store
from mirepoix.sources.tables import load_repartitioned, load_table


def load_scraped_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_recipes")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid scraped records."""
    return recipes.get_scraped_records(load_scraped_recipes(spark, data_dir))


def recipe_count(spark: SparkSession, data_dir: str) -> int:
    return recipes.count_recipes(records(spark, data_dir))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingredient lines with their positions and normalized keys."""
    return recipes.add_normalized_keys(
        recipes.explode_recipe_lines(records(spark, data_dir))
    )


def load_unordered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingredient lines with their normalized keys, without positions."""
    repartitioned = recipes.get_scraped_records(
        load_repartitioned(spark, data_dir, "raw_recipes", "record_no")
    )
    return recipes.add_normalized_keys(recipes.explode_unordered_lines(repartitioned))


def keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ingredient keys of each recipe."""
    return recipes.get_distinct_recipe_keys(load_unordered_lines(spark, data_dir))


def create_pair_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch store containing the pair table."""
    store = Store.in_scratch(spark, "pairs")
    with store.transaction() as txn:
        write_pair_table(txn, keys(spark, data_dir))
    return store


def index(spark: SparkSession, data_dir: str) -> SearchIndex:
    """Build the recipe search index."""
    return SearchIndex.from_records(records(spark, data_dir))


def build_inverted_index(spark: SparkSession, data_dir: str) -> SearchIndex:
    """Build the recipe search index as an inverted index, for searching or writing to a store."""
    return InvertedIndex.from_records(records(spark, data_dir))


def create_index_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch store containing the search index."""
    store = Store.in_scratch(spark, "index")
    write_index(store, build_inverted_index(spark, data_dir))
    return store


def recipe_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_repartitioned(spark, data_dir, "recipe_files", "file_name")


def unpack_recipe_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived recipe files to a scratch directory and return its path."""
    return restore_files(
        load_table(spark, data_dir, "recipe_files"), scratch_path(spark, "recipe-files")
    )


def lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated ingredient lookup log."""
    return deduplicate_requests(load_table(spark, data_dir, "ingredient_lookups"))


def uploads(
    spark: SparkSession, data_dir: str, keep_rejects: bool = False
) -> DataFrame:
    """Deduplicate and materialize the uploads, and return the valid ones.

    With ``keep_rejects``, invalid uploads are written out with their validation errors.
    """
    deduplicated = materialize(
        deduplicate_requests(load_table(spark, data_dir, "recipe_uploads"))
    )
    if keep_rejects:
        invalid_uploads(deduplicated).write.json(scratch_path(spark, "invalid-uploads"))
    return get_valid_uploads(deduplicated)


def prepare_uploads_and_index(spark: SparkSession, data_dir: str) -> list:
    """Load the valid uploads and build the search index concurrently."""
    return run_concurrently(
        spark, lambda: uploads(spark, data_dir), lambda: index(spark, data_dir)
    )


def prepare_uploads_and_inverted_index(
    spark: SparkSession, data_dir: str, keep_rejects: bool = False
) -> list:
    """Load the valid uploads and build the inverted index concurrently."""
    return run_concurrently(
        spark,
        lambda: uploads(spark, data_dir, keep_rejects),
        lambda: build_inverted_index(spark, data_dir),
    )


def capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per flight, enriched with its aircraft's capacity."""
    flights = get_latest_flights(load_table(spark, data_dir, "flight_events"))
    return with_capacity(flights, load_table(spark, data_dir, "aircraft_types"))
