"""Streaming jobs backfilled from stored logs. Each returns its output table after processing all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mirepoix.operators.cooccurrence import compute_key_stats
from mirepoix.operators.recipes import RECIPE_COLUMNS
from mirepoix.plans.index_store import read_index
from mirepoix.plans.recipe_store import PAIRS, RECIPES
from mirepoix.queries import inputs
from mirepoix.sources.recipe_json import SCRAPED_SCHEMA
from mirepoix.sources.requests import LOOKUP_SCHEMA, UPLOAD_SCHEMA
from mirepoix.sources.store import Store
from mirepoix.sources.tables import load_table
from mirepoix.streaming import flights, recipes, requests, sources


def _replay_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.replay(
        load_table(spark, data_dir, "ingredient_lookups"), LOOKUP_SCHEMA
    )


def stream_ingest_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest files from a landing directory and return the recipe table."""
    source_dir = inputs.unpack_recipe_files(spark, data_dir)
    store = Store.in_scratch(spark, "recipes")
    batch_size = sources.compute_batch_size(
        load_table(spark, data_dir, "recipe_files").count()
    )
    inbox = sources.Inbox(spark, source_dir, f"{store.root}/inbox", batch_size)
    recipes.ingest_recipe_files(inbox.files(), store).awaitTermination()
    return store.read(RECIPES).select(*RECIPE_COLUMNS)


def stream_cooccurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the pair table from a stream of scraped records."""
    scraped_stream = sources.replay(
        load_table(spark, data_dir, "raw_recipes"), SCRAPED_SCHEMA
    )
    store = Store.in_scratch(spark, "pairs")
    recipes.maintain_pair_counts(scraped_stream, store).awaitTermination()
    return store.read(PAIRS)


def stream_upload_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five matches in the stored index for each incoming upload, deduplicating repeated uploads."""
    upload_stream = sources.replay(
        load_table(spark, data_dir, "recipe_uploads"), UPLOAD_SCHEMA
    )
    index = read_index(inputs.create_index_store(spark, data_dir).snapshot())
    store = Store.in_scratch(spark, "matches")
    requests.check_uploads(upload_stream, index, store).awaitTermination()
    return store.read(requests.MATCHES_TABLE)


def stream_ingredient_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top partners in the stored pair table for each incoming lookup, deduplicating repeated lookups."""
    pairs = inputs.create_pair_store(spark, data_dir).read(PAIRS)
    store = Store.in_scratch(spark, "answers")
    requests.answer_lookups(
        _replay_lookups(spark, data_dir), pairs, store
    ).awaitTermination()
    return store.read(requests.ANSWERS_TABLE)


def stream_lookup_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming lookups per hour and key, and flag whether each key has partners in the catalog."""
    key_stats = compute_key_stats(inputs.keys(spark, data_dir))
    store = Store.in_scratch(spark, "demand")
    requests.track_lookup_demand(
        _replay_lookups(spark, data_dir), key_stats, store
    ).awaitTermination()
    return store.read(requests.DEMAND_TABLE).select(
        "hour_start", "ingredient", "lookup_count", "answerable"
    )


def stream_route_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily capacity per route from flight events, including aircraft swaps and diversions."""
    event_stream = sources.replay(
        load_table(spark, data_dir, "flight_events"), sources.FLIGHT_EVENT_SCHEMA
    )
    store = Store.in_scratch(spark, "routes")
    flights.maintain_route_capacity(
        event_stream, load_table(spark, data_dir, "aircraft_types"), store
    ).awaitTermination()
    return flights.read_route_capacity(store.snapshot())
