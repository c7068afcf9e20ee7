"""Queries for flights and their cargo capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, percentile_approx, regexp_extract

from mirepoix.operators import capacity
from mirepoix.operators.skew import prepare_lookup_table
from mirepoix.plans import capacity_store
from mirepoix.plans.capacity_store import AIRCRAFT, CAPACITY
from mirepoix.queries import inputs
from mirepoix.scratch import materialize, scratch_path
from mirepoix.sources import aircraft_json, event_csv
from mirepoix.sources.deliveries import list_files, restore_files
from mirepoix.sources.store import Store
from mirepoix.sources.tables import load_repartitioned, load_table

REJECTED_REQUESTS = "rejected_requests"


def _unpack_aircraft_file(spark: SparkSession, data_dir: str) -> str:
    lines = load_table(spark, data_dir, "aircraft_lines")
    return aircraft_json.restore_aircraft_lines(lines, scratch_path(spark, "aircraft"))


def _load_valid_requests(
    spark: SparkSession, data_dir: str, need_route: bool
) -> DataFrame:
    """Validate the capacity requests and quarantine the rejected ones with their rejection reason.

    The result still includes the rejected requests, which have a non-null ``reason``.
    """
    validated = capacity.validate_requests(
        load_table(spark, data_dir, "capacity_requests"), need_route
    )
    with Store.in_scratch(spark, "requests").transaction() as txn:
        txn.append(REJECTED_REQUESTS, validated.dropna(subset="reason"))
    return validated


def read_event_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all delivered event CSV files into typed rows and quarantine malformed lines."""
    # File names can repeat across deliveries, so name each restored file after its delivery number.
    unique_name = concat(
        lit("delivery_"), col("delivery_no").cast("string"), lit(".csv")
    )
    archive = load_table(spark, data_dir, "event_files").withColumn(
        "file_name", unique_name
    )
    lines = event_csv.read_event_lines(
        list_files(spark, restore_files(archive, scratch_path(spark, "event-files")))
    )
    delivery_no = (
        regexp_extract("file_name", "-?[0-9]+", 0).cast("bigint").alias("delivery_no")
    )
    parsed = materialize(event_csv.parse_event_lines(lines.select(delivery_no, "line")))
    with Store.in_scratch(spark, "events").transaction() as txn:
        txn.append(capacity_store.BAD_LINES, event_csv.bad_lines(parsed))
    return event_csv.filter_valid_events(parsed)


def read_aircraft_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the aircraft catalogue from JSON Lines, dropping malformed lines and incomplete records."""
    return aircraft_json.read_aircraft(spark, _unpack_aircraft_file(spark, data_dir))


def ingest_files_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event deliveries in two batches, deduplicated by file name, and report each file's load status."""
    deliveries = load_repartitioned(spark, data_dir, "event_files", "delivery_no")
    median_delivery_no = deliveries.agg(percentile_approx("delivery_no", 0.5)).first()[
        0
    ]
    in_first_batch = col("delivery_no") <= lit(median_delivery_no)
    store = Store.in_scratch(spark, "events")
    for batch_filter in (in_first_batch, ~in_first_batch):
        capacity_store.load_deliveries(store, deliveries.filter(batch_filter))
    return capacity_store.build_delivery_report(store.snapshot(), deliveries)


def export_capacity_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full flight pipeline on the first delivery of each file name and read back its CSV export."""
    deliveries = load_table(spark, data_dir, "event_files")
    first_deliveries = (
        deliveries.groupBy("file_name")
        .agg(F.min("delivery_no").alias("delivery_no"))
        .select("delivery_no")
    )
    events_dir = restore_files(
        deliveries.join(prepare_lookup_table(first_deliveries), "delivery_no"),
        scratch_path(spark, "event-files"),
    )
    store = Store.in_scratch(spark, "flights")
    export_path = capacity_store.export_capacity(
        spark, events_dir, _unpack_aircraft_file(spark, data_dir), store.root
    )
    return event_csv.read_csv(
        spark,
        export_path,
        store.read(CAPACITY).select(*capacity.CAPACITY_COLUMNS).schema,
    )


def latest_event_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per flight, with the fields of its latest position report."""
    return capacity.get_latest_flights(load_table(spark, data_dir, "flight_events"))


def enrich_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all flights, enriched with aircraft name, category, volume and payload."""
    with Store.in_scratch(spark, "flights").transaction() as txn:
        return txn.replace(CAPACITY, inputs.capacity(spark, data_dir)).select(
            *capacity.CAPACITY_COLUMNS
        )


def upsert_flights(
    spark: SparkSession, data_dir: str, second_load_from: str = "2024-05-13"
) -> DataFrame:
    """Load the flights from daily files before ``second_load_from``, then upsert those from the remaining files."""
    events = load_table(spark, data_dir, "flight_events")
    store = Store.in_scratch(spark, "flights")
    with store.transaction() as txn:
        txn.replace(AIRCRAFT, load_table(spark, data_dir, "aircraft_types"))
    in_first_load = col("source_file") < second_load_from
    capacity_store.upsert_flights(
        store, capacity.get_latest_flights(events.filter(in_first_load))
    )
    return capacity_store.upsert_flights(
        store, capacity.get_latest_flights(events.filter(~in_first_load))
    ).drop("is_known")


def upsert_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer aircraft file into the stored catalogue and return the flights whose capacity changed."""
    store = Store.in_scratch(spark, "flights")
    with store.transaction() as txn:
        txn.replace(AIRCRAFT, load_table(spark, data_dir, "aircraft_types"))
        txn.replace(CAPACITY, inputs.capacity(spark, data_dir))
    aircraft_updates = aircraft_json.parse_aircraft_lines(
        load_table(spark, data_dir, "aircraft_lines")
    )
    return capacity_store.upsert_aircraft(store, aircraft_updates).select(
        "flight_id",
        "equipment",
        *capacity.AIRCRAFT_COLUMNS,
        col("old.volume_m3").alias("old_volume_m3"),
        col("old.payload_kg").alias("old_payload_kg"),
    )


def filter_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights matching each request's origin, destination and date. Airports match by IATA or ICAO code."""
    validated = _load_valid_requests(spark, data_dir, need_route=False)
    return capacity.match_requests(
        validated, inputs.capacity(spark, data_dir).select(*capacity.CAPACITY_COLUMNS)
    )


def daily_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily flight count, volume and payload for each request with both an origin and a destination."""
    validated = _load_valid_requests(spark, data_dir, need_route=True)
    return capacity.summarize_requests(validated, inputs.capacity(spark, data_dir))


def route_capacity_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily flight count, volume and payload for every route."""
    return capacity.summarize_routes(inputs.capacity(spark, data_dir))


def unknown_equipment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report equipment codes missing from the aircraft catalogue, with counts of flights whose capacity is unknown."""
    return capacity.summarize_unknown_equipment(inputs.capacity(spark, data_dir))
