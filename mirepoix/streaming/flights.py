"""Incrementally maintain per-flight and per-route capacity from a stream of position reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from mirepoix.operators.capacity import (
    ROUTE_KEY,
    get_latest_flights,
    with_capacity,
    with_route,
)
from mirepoix.operators.skew import broadcast_if_small
from mirepoix.plans.capacity_store import CAPACITY
from mirepoix.scratch import materialize
from mirepoix.sources.store import Snapshot, Store, Transaction
from mirepoix.streaming.sink import AVAILABLE_NOW, Trigger, start_transactional_sink

ROUTES_TABLE = "routes"

_MEASURES = ("volume_m3", "payload_kg")
# Store running totals as decimals so retracting a flight exactly cancels its earlier contribution.
_DECIMAL_TYPE = "decimal(38, 15)"


def _compute_route_deltas(capacity_df: DataFrame, sign: int) -> DataFrame:
    """Return each flight's contribution to its route totals, or its retraction if ``sign`` is -1."""
    deltas = {
        "total_flights": lit(sign),
        "unknown_flights": (~col("is_known")).cast("int") * sign,
    }
    for measure in _MEASURES:
        deltas[f"flights_with_{measure}"] = col(measure).isNotNull().cast("int") * sign
        deltas[f"total_{measure}"] = (coalesce(measure, lit(0.0)) * sign).cast(
            _DECIMAL_TYPE
        )
    return with_route(capacity_df).withColumns(deltas).select(*ROUTE_KEY, *deltas)


def _sum_by_route(df: DataFrame) -> DataFrame:
    return df.groupBy(*ROUTE_KEY).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in ROUTE_KEY]
    )


def maintain_route_capacity(
    events_df: DataFrame,
    aircraft_df: DataFrame,
    store: Store,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update the ``capacity`` and ``routes`` tables from a stream of flight events.

    The streaming state holds the maximum event seen for each flight. A flight with new events is retracted from the
    totals for its stored day and route, then added to the totals for its current ones.
    """

    def apply_batch(txn: Transaction, flights_df: DataFrame) -> None:
        previous = store.snapshot(txn.version)
        deltas_df = _compute_route_deltas(
            txn.upsert(CAPACITY, with_capacity(flights_df, aircraft_df), ["flight_id"]),
            1,
        )
        if ROUTES_TABLE in previous:
            replaced_df = previous.read(
                CAPACITY, matching=broadcast_if_small(flights_df.select("flight_id"))
            )
            deltas_df = materialize(
                _sum_by_route(
                    deltas_df.unionByName(_compute_route_deltas(replaced_df, -1))
                )
            )
            deltas_df = deltas_df.unionByName(
                previous.read(
                    ROUTES_TABLE,
                    matching=broadcast_if_small(deltas_df.select(ROUTE_KEY)),
                )
            )
        txn.upsert(ROUTES_TABLE, _sum_by_route(deltas_df), ROUTE_KEY)

    return start_transactional_sink(
        get_latest_flights(events_df),
        store,
        "maintain_route_capacity",
        apply_batch,
        trigger,
    )


def read_route_capacity(snapshot: Snapshot) -> DataFrame:
    """Read the totals for routes with at least one flight. A total is null if no flight has that measure."""
    total_cols = [
        when(
            col(f"flights_with_{measure}") > 0, col(f"total_{measure}").cast("double")
        ).alias(f"total_{measure}")
        for measure in _MEASURES
    ]
    routes_df = snapshot.read(ROUTES_TABLE).filter(col("total_flights") > 0)
    return routes_df.select(*ROUTE_KEY, "total_flights", "unknown_flights", *total_cols)
