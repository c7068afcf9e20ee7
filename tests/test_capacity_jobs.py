"""Tests for the flight capacity jobs across multiple runs. The malformed line is synthetic test data."""

import csv
import json
from pathlib import Path

import pytest

from mirepoix.operators.capacity import FLIGHT_COLUMNS
from mirepoix.plans import capacity_store
from mirepoix.plans.capacity_store import (
    AIRCRAFT,
    BAD_LINES,
    CAPACITY,
    EVENTS,
    LOADED_FILES,
)
from tests.compare import rows
from tests.odd_tables import HEADER, make_aircraft_type, event_line
from tests.stopping import stopped_at_commit


def make_event_csv(*records: tuple[str, str, str]) -> str:
    events = [
        dict(zip(("flight_id", "event_time", "equipment"), record))
        for record in records
    ]
    return "\n".join([HEADER, *map(event_line, events)])


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "events").mkdir()
    (tmp_path / "aircraft.json").write_text(json.dumps(make_aircraft_type("J1")))
    return tmp_path / "events"


def run_export(spark, inbox, store) -> dict[str, str]:
    output_dir = capacity_store.export_capacity(
        spark, str(inbox), str(inbox.with_name("aircraft.json")), store.root
    )
    parts = [part.read_text().splitlines() for part in Path(output_dir).glob("*.csv")]
    return {
        row["flight_id"]: row["aircraft_name"]
        for lines in parts
        for row in csv.DictReader(lines)
    }


def test_incremental_runs_load_only_new_file_names(spark, inbox, store):
    jet_name = make_aircraft_type("J1")["full_name"]
    (inbox / "a.csv").write_text(
        make_event_csv(("1", "10:00:00", "J1"), ("2", "10:00:00", "")) + "\nbad;line"
    )
    (inbox / "empty.csv").write_text("")
    assert (
        run_export(spark, inbox, store)
        == run_export(spark, inbox, store)
        == {"1": jet_name, "2": "Unknown Aircraft"}
    )

    for name in ("a.csv", "empty.csv"):
        (inbox / name).write_text(make_event_csv(("3", "10:00:00", "J1")))
    (inbox / "b.csv").write_text(
        make_event_csv(("1", "09:00:00", ""), ("2", "11:00:00", "J1"))
    )
    assert run_export(spark, inbox, store) == {"1": jet_name, "2": jet_name}
    assert store.read(EVENTS).count() == 4
    assert rows(store.read(BAD_LINES)) == [("a.csv", "bad;line", "field_count")]
    assert rows(store.read(LOADED_FILES).select("file_name")) == sorted(
        (path.name,) for path in inbox.iterdir()
    )


def test_missing_inputs_raise_file_not_found(spark, inbox, store):
    with pytest.raises(FileNotFoundError, match="No files"):
        run_export(spark, inbox, store)
    with pytest.raises(FileNotFoundError, match="not found"):
        run_export(spark, inbox.with_name("missing"), store)
    (inbox / "a.csv").write_text(HEADER)
    with pytest.raises(FileNotFoundError, match="not found"):
        capacity_store.export_capacity(
            spark, str(inbox), str(inbox / "missing.json"), store.root
        )
    assert store.version() == 0


def test_load_deliveries_is_idempotent_across_failures_and_retries(spark, store):
    delivery = (1, "a.csv", make_event_csv(("1", "10:00:00", "J1")))
    deliveries_df = spark.createDataFrame(
        [delivery], ["delivery_no", "file_name", "content"]
    )
    for after_commit in (False, True):
        with stopped_at_commit(after_commit):
            capacity_store.load_deliveries(store, deliveries_df)
    capacity_store.load_deliveries(store, deliveries_df)
    assert (store.version(), store.read(EVENTS).count()) == (1, 1)


def test_upserting_new_aircraft_type_updates_stored_capacity_once(spark, store):
    with store.transaction() as txn:
        txn.replace(AIRCRAFT, spark.createDataFrame([make_aircraft_type("J1")]))
    flights = [dict.fromkeys(FLIGHT_COLUMNS, code) for code in ("J1", "J2")]
    with stopped_at_commit():
        capacity_store.upsert_flights(store, spark.createDataFrame(flights))
    assert CAPACITY not in store.snapshot()
    capacity_store.upsert_flights(store, spark.createDataFrame(flights))
    new_aircraft_df = spark.createDataFrame([make_aircraft_type("J2", volume=5.0)])
    assert [
        capacity_store.upsert_aircraft(store, new_aircraft_df).count() for _ in range(2)
    ] == [1, 0]
    assert store.version() == 3
    assert rows(store.read(CAPACITY).select("flight_id", "volume_m3")) == [
        ("J1", 10.1),
        ("J2", 5.0),
    ]
