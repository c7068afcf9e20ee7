"""Derive flights, their cargo capacity and daily route totals from position reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    nullif,
    struct,
    when,
)

from mirepoix.functions.text import first_non_empty, empty_if_null
from mirepoix.operators.skew import broadcast_if_small
from mirepoix.scratch import materialize

# Default name and category for equipment missing from the aircraft catalogue.
UNKNOWN_NAME = "Unknown Aircraft"
UNKNOWN_CATEGORY = "unknown_aircraft"

_AIRPORT_COLUMNS = (
    "origin_iata",
    "origin_icao",
    "destination_iata",
    "destination_icao",
)
_DETAIL_COLUMNS = (*_AIRPORT_COLUMNS, "equipment", "operator", "registration")
# Sort key that determines a flight's latest event. Fields are compared as strings.
_EVENT_ORDER = ("event_date", "event_time", "flight", *_DETAIL_COLUMNS)

FLIGHT_COLUMNS = ("flight_id", "flight_number", "flight_date", *_DETAIL_COLUMNS)
AIRCRAFT_COLUMNS = ("aircraft_name", "category", "volume_m3", "payload_kg")
CAPACITY_COLUMNS = (*FLIGHT_COLUMNS, *AIRCRAFT_COLUMNS)
ROUTE_KEY = ["flight_date", "origin", "destination"]


def get_latest_flights(events: DataFrame) -> DataFrame:
    """Return one row per flight with the fields of its latest event. Supports streaming DataFrames.

    Map-side partial aggregation prevents skew from transponders that report continuously.
    """
    event = struct(*[empty_if_null(name).alias(name) for name in _EVENT_ORDER])
    return (
        events.filter(col("flight_id") != "")
        .groupBy("flight_id")
        .agg(F.max(event).alias("latest"))
        .select("flight_id", "latest.*")
        .withColumnsRenamed({"flight": "flight_number", "event_date": "flight_date"})
        .select(*FLIGHT_COLUMNS)
    )


def with_capacity(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Add each flight's aircraft name, category, volume and payload, and an ``is_known`` flag for its type."""
    aircraft_types = aircraft.filter(col("code_icao") != "").select(
        col("code_icao").alias("equipment"),
        "full_name",
        "category",
        "volume",
        "payload",
        lit(True).alias("listed"),
    )
    is_known = col("listed").isNotNull()
    return (
        flights.select(*FLIGHT_COLUMNS)
        .join(broadcast_if_small(aircraft_types), "equipment", "left")
        .select(
            *FLIGHT_COLUMNS,
            when(is_known, col("full_name"))
            .otherwise(UNKNOWN_NAME)
            .alias("aircraft_name"),
            when(is_known, col("category"))
            .otherwise(UNKNOWN_CATEGORY)
            .alias("category"),
            col("volume").alias("volume_m3"),
            col("payload").alias("payload_kg"),
            is_known.alias("is_known"),
        )
    )


def validate_requests(requests: DataFrame, require_route: bool = False) -> DataFrame:
    """Fill missing filters with '' and add a rejection ``reason``, which is null for valid requests."""
    date = col("flight_date")
    is_valid_date = (
        date.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
        & date.try_cast("date").isNotNull()
    )
    reason = when((date != "") & ~is_valid_date, "bad_date")
    if require_route:
        reason = reason.when(
            (col("origin") == "") | (col("destination") == ""), "no_route"
        )
    filters = requests.select(
        "request_id", *[empty_if_null(name).alias(name) for name in ROUTE_KEY]
    )
    return filters.withColumn("reason", reason)


def match_requests(validated_requests: DataFrame, flights: DataFrame) -> DataFrame:
    """Join each valid request to the rows of ``flights`` that match all its filters.

    Each flight is exploded into the filter combinations it matches (at most 18), so optional conditions become a
    single equi-join.
    """

    def explode_filter_values(*columns: str) -> Column:
        return explode(array_distinct(array(lit(""), *columns)))

    join_keys = ["wanted_date", "wanted_origin", "wanted_destination"]
    valid = (
        validated_requests.filter(col("reason").isNull())
        .select("request_id", *ROUTE_KEY)
        .toDF("request_id", *join_keys)
    )
    return (
        flights.withColumn(
            "wanted_origin", explode_filter_values("origin_iata", "origin_icao")
        )
        .withColumn(
            "wanted_destination",
            explode_filter_values("destination_iata", "destination_icao"),
        )
        .withColumn("wanted_date", explode_filter_values("flight_date"))
        .join(broadcast_if_small(valid), join_keys)
        .select("request_id", *flights.columns)
    )


def _capacity_aggregates() -> list[Column]:
    return [
        count("*").alias("total_flights"),
        count_if(~col("is_known")).alias("unknown_flights"),
        F.sum("volume_m3").alias("total_volume_m3"),
        F.sum("payload_kg").alias("total_payload_kg"),
    ]


def summarize_requests(validated_requests: DataFrame, capacity: DataFrame) -> DataFrame:
    """Sum flights, volume and payload per valid request and day. Flights are pre-aggregated before the join."""
    daily_totals = capacity.groupBy("flight_date", *_AIRPORT_COLUMNS).agg(
        *_capacity_aggregates()
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("total_flights", "total_volume_m3", "total_payload_kg")
    ]
    return (
        match_requests(validated_requests, daily_totals)
        .groupBy("request_id", "flight_date")
        .agg(*sums)
    )


def with_route(flights: DataFrame) -> DataFrame:
    """Add ``origin`` and ``destination`` as IATA codes, falling back to ICAO codes."""
    return flights.withColumns(
        {
            end: first_non_empty(f"{end}_iata", f"{end}_icao")
            for end in ("origin", "destination")
        }
    )


def summarize_routes(capacity: DataFrame) -> DataFrame:
    """Sum flights, flights with an unknown aircraft type, volume and payload per day and route."""
    return with_route(capacity).groupBy(*ROUTE_KEY).agg(*_capacity_aggregates())


def summarize_unknown_equipment(capacity: DataFrame) -> DataFrame:
    """Return flight count, operator count and share of all flights per equipment code missing from the catalogue."""
    equipment_counts = materialize(
        capacity.groupBy("equipment", "is_known").agg(
            count("*").alias("flight_count"),
            count_distinct(nullif("operator", lit(""))).alias("operator_count"),
        )
    )
    share = col("flight_count") / equipment_counts.agg(F.sum("flight_count")).scalar()
    return (
        equipment_counts.filter(~col("is_known"))
        .drop("is_known")
        .withColumn("flight_share", share)
    )
