"""Load the aircraft, event, flight and capacity tables of the flight store."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, nullif, struct

from mirepoix.operators import merge
from mirepoix.operators.capacity import (
    AIRCRAFT_COLUMNS,
    CAPACITY_COLUMNS,
    get_latest_flights,
    with_capacity,
)
from mirepoix.operators.skew import broadcast_if_small, prepare_lookup_table
from mirepoix.scratch import materialize
from mirepoix.session import run_concurrently
from mirepoix.sources import event_csv
from mirepoix.sources.aircraft_json import read_aircraft
from mirepoix.sources.deliveries import list_files
from mirepoix.sources.store import Snapshot, Store, Transaction

AIRCRAFT = "aircraft"
EVENTS = "events"
BAD_LINES = "bad_lines"
LOADED_FILES = "loaded_files"
FLIGHTS = "flights"
CAPACITY = "capacity"
LATEST_EXPORT = "latest_export"


def _filter_new_files(snapshot: Snapshot, files: DataFrame) -> DataFrame:
    if LOADED_FILES in snapshot:
        files = files.join(snapshot.read(LOADED_FILES), "file_name", "left_anti")
    return materialize(files)


def _append_events(txn: Transaction, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Append the events, malformed lines and names of new ``files`` in the same commit. Returns the events."""
    parsed = materialize(event_csv.parse_event_lines(lines.select("file_name", "line")))
    return run_concurrently(
        txn.spark,
        lambda: txn.append(EVENTS, event_csv.filter_valid_events(parsed)),
        lambda: txn.append(BAD_LINES, event_csv.bad_lines(parsed)),
        lambda: txn.append(LOADED_FILES, files.select("file_name", "delivery_no")),
    )[0]


def load_deliveries(store: Store, deliveries: DataFrame) -> None:
    """Append events from rows of ``delivery_no``, ``file_name`` and ``content``. Each file name is loaded only once."""
    with store.transaction() as txn:
        new_files = _filter_new_files(
            txn,
            deliveries.groupBy("file_name").agg(
                F.min("delivery_no").alias("delivery_no")
            ),
        )
        new_deliveries = deliveries.join(
            broadcast_if_small(new_files.select("delivery_no")),
            "delivery_no",
            "left_semi",
        )
        _append_events(txn, new_files, event_csv.split_event_lines(new_deliveries))


def build_delivery_report(snapshot: Snapshot, deliveries: DataFrame) -> DataFrame:
    """Report, per loaded file name, the loaded delivery and the counts of skipped deliveries, events and flights."""
    skipped_counts = deliveries.groupBy("file_name").agg(
        (count("*") - 1).alias("skipped")
    )
    loaded_counts = (
        snapshot.read(EVENTS)
        .groupBy("file_name")
        .agg(
            count("*").alias("event_count"),
            count_distinct(nullif("flight_id", lit(""))).alias("flight_count"),
        )
    )
    report = (
        snapshot.read(LOADED_FILES)
        .join(skipped_counts, "file_name")
        .join(loaded_counts, "file_name", "left")
    )
    return report.fillna({"event_count": 0, "flight_count": 0})


def upsert_flights(store: Store, flights: DataFrame) -> DataFrame:
    """Upsert flights and their capacity rows by ``flight_id``.

    Returns the full capacity table with each flight's ``outcome``.
    """
    with store.transaction() as txn:
        new_capacity = with_capacity(
            txn.upsert(FLIGHTS, flights, ["flight_id"]), txn.read(AIRCRAFT)
        )
        existing_capacity = (
            txn.read(CAPACITY) if CAPACITY in txn else new_capacity.filter(lit(False))
        )
        return merge.upsert(
            existing_capacity,
            txn.upsert(CAPACITY, new_capacity, ["flight_id"]),
            ["flight_id"],
        )


def upsert_aircraft(store: Store, updates: DataFrame) -> DataFrame:
    """Upsert aircraft types and recompute the capacity of the flights that use them.

    Returns the changed capacity rows, with their previous values in the struct ``old``.
    """
    with store.transaction() as txn:
        existing = txn.read(AIRCRAFT)
        changed_types = txn.upsert(
            AIRCRAFT, updates.select(existing.columns).subtract(existing), ["code_icao"]
        )
        changed_codes = broadcast_if_small(
            changed_types.select(col("code_icao").alias("equipment"))
        )
        old_capacity = txn.read(CAPACITY).join(changed_codes, "equipment", "left_semi")
        new_capacity = txn.upsert(
            CAPACITY, with_capacity(old_capacity, changed_types), ["flight_id"]
        )
    values = struct(*AIRCRAFT_COLUMNS)
    return new_capacity.join(
        old_capacity.select("flight_id", values.alias("old")), "flight_id"
    ).filter(values != col("old"))


def export_capacity(
    spark: SparkSession, event_folder: str, aircraft_file: str, store_path: str
) -> str:
    """Run the end-to-end flight job against the store at ``store_path`` and return the CSV export directory.

    The load is incremental: previously loaded event files are skipped, and only flights with new events are
    recomputed. The source files are left in place.
    """
    event_files, aircraft = run_concurrently(
        spark,
        lambda: list_files(spark, event_folder),
        lambda: materialize(read_aircraft(spark, aircraft_file)),
    )
    with Store(spark, store_path).transaction() as txn:
        new_files = _filter_new_files(
            txn, event_files.withColumn("delivery_no", lit(None).cast("bigint"))
        )
        events = _append_events(txn, new_files, event_csv.read_event_lines(new_files))
        if FLIGHTS in txn:
            events = txn.read(
                EVENTS,
                matching=prepare_lookup_table(events.select("flight_id").distinct()),
            )
        txn.upsert(FLIGHTS, get_latest_flights(events), ["flight_id"])
        capacity = txn.replace(
            CAPACITY, with_capacity(txn.read(FLIGHTS), txn.replace(AIRCRAFT, aircraft))
        )
        export_path = f"{txn.root}/exports/{txn.version + 1:08d}-{uuid.uuid4().hex}"
        txn.properties[LATEST_EXPORT] = event_csv.write_csv(
            capacity.select(*CAPACITY_COLUMNS), export_path
        )
    return export_path
