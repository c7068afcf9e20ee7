"""Test streaming jobs with crashes, replayed batches, late data and duplicate rows."""

import json
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from mirepoix.plans.recipe_store import LINES, PAIRS, RECIPES, REJECTS
from mirepoix.sources.requests import LOOKUP_SCHEMA
from mirepoix.streaming import flights, recipes, requests
from mirepoix.streaming.sink import start_transactional_sink
from mirepoix.streaming.sources import FLIGHT_EVENT_SCHEMA, Inbox, read_folder_stream
from tests.compare import rows
from tests.odd_tables import make_aircraft_type
from tests.stopping import stopped_at_commit


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_to_inbox(inbox: Path, *records: dict) -> None:
    (inbox / f"{len(list(inbox.iterdir()))}.json").write_text(
        "\n".join(map(json.dumps, records))
    )


def run_until_crash(start_query, after_commit: bool) -> None:
    """Run a streaming query and simulate a crash just before or just after its first commit to the store."""
    with stopped_at_commit(after_commit):
        start_query().awaitTermination()


def test_ingestion_with_late_files_and_crashes_matches_single_load(spark, inbox, store):
    def start_query():
        return recipes.ingest_recipe_files(
            Inbox(spark, str(inbox), f"{store.root}/inbox").files(), store
        )

    for name, after_commit in (("c", True), ("_a", False)):
        (inbox / f"{name}.json").write_text(
            json.dumps([{"id": "1", "title": name, "ingredients": [name, "2 eggs"]}])
        )
        os.utime(inbox / f"{name}.json", (ord(name[-1]), ord(name[-1])))
        run_until_crash(start_query, after_commit)
    (inbox / "b.json").write_text(json.dumps([{"id": "1", "ingredients": ["b"]}]))
    (inbox / "empty.json").touch()
    start_query().awaitTermination()
    assert rows(store.read(RECIPES).select("title", "copies", "line_count")) == [
        ("_a", 3, 5)
    ]
    assert rows(store.read(LINES).select("pos", "raw_text")) == list(
        enumerate(["_a", "2 eggs", "b", "c", "2 eggs"])
    )
    assert rows(store.read(REJECTS)) == [("empty.json", None, "broken_file", "")]


def test_running_stream_discovers_new_files(spark, inbox, store):
    source = Inbox(spark, str(inbox), f"{store.root}/inbox")
    seen_files = []

    def process_batch(txn, batch_df):
        seen_files.extend(row.file_name for row in batch_df.collect())
        if "late" in seen_files:
            raise ConnectionError("seen enough")
        (inbox / "late").touch()

    (inbox / "early").touch()
    with pytest.raises(StreamingQueryException, match="seen enough"):
        source.follow(
            start_transactional_sink(
                source.files(),
                store,
                "note",
                process_batch,
                {"processingTime": "0 seconds"},
            ),
            seconds=1,
        )
    assert seen_files == ["early", "late"]


def test_demand_deduplicates_lookups_regardless_of_lateness(spark, inbox, store):
    known_ingredients_df = spark.createDataFrame(
        [("salt", True)], ["ingredient", "paired"]
    )

    def start_query():
        return requests.track_lookup_demand(
            read_folder_stream(spark, str(inbox), LOOKUP_SCHEMA),
            known_ingredients_df,
            store,
        )

    def make_lookup(query_id: int, month: int) -> dict:
        return {
            "query_id": query_id,
            "requested_at": f"2024-0{month}-10T02:30:00",
            "ingredient": "Salt",
        }

    write_to_inbox(inbox, make_lookup(1, month=3), make_lookup(2, month=9))
    run_until_crash(start_query, after_commit=True)
    write_to_inbox(inbox, make_lookup(1, month=3), make_lookup(3, month=3))
    start_query().awaitTermination()
    demand = [
        (row.hour_start.isoformat(), row.lookup_count)
        for row in store.read(requests.DEMAND_TABLE).collect()
    ]
    assert sorted(demand) == [("2024-03-10T02:00:00", 2), ("2024-09-10T02:00:00", 1)]


def test_failed_lookups_are_written_to_separate_table(spark, inbox, store):
    pairs_df = spark.createDataFrame(
        [("salt", "rice", 4)], ["ingredient_a", "ingredient_b", "pair_count"]
    )
    for _ in range(2):
        write_to_inbox(
            inbox,
            *(
                {"query_id": query_id, "ingredient": text}
                for query_id, text in enumerate(["salt", "", "tar"])
            ),
        )
        requests.answer_lookups(
            read_folder_stream(spark, str(inbox), LOOKUP_SCHEMA), pairs_df, store
        ).awaitTermination()
    assert rows(store.read(requests.ANSWERS_TABLE)) == [(0, 1, "salt", "rice", 4)]
    failed_df = store.read(requests.FAILED_LOOKUPS_TABLE).drop("detail", "line")
    assert rows(failed_df) == [(1, "ValidationError"), (2, "IngredientNotFoundError")]


def test_diversion_updates_route_capacity_and_stale_event_is_ignored(
    spark, inbox, store
):
    aircraft_df = spark.createDataFrame([make_aircraft_type("J1")])

    def start_query():
        return flights.maintain_route_capacity(
            read_folder_stream(spark, str(inbox), FLIGHT_EVENT_SCHEMA),
            aircraft_df,
            store,
        )

    def make_event(
        flight_id: str, event_time: str, destination: str, equipment: str = "J1"
    ) -> dict:
        return {
            "flight_id": flight_id,
            "event_time": event_time,
            "destination_iata": destination,
            "equipment": equipment,
        }

    write_to_inbox(
        inbox,
        make_event("1", "10:00", "AAA"),
        make_event("2", "10:00", "AAA", "unlisted"),
        make_event("3", "10:00", "CCC"),
    )
    start_query().awaitTermination()
    write_to_inbox(
        inbox, make_event("1", "11:00", "BBB"), make_event("3", "11:00", "BBB")
    )
    run_until_crash(start_query, after_commit=True)
    write_to_inbox(inbox, make_event("1", "10:30", "AAA"))
    start_query().awaitTermination()
    routes_df = flights.read_route_capacity(store.snapshot()).drop(
        "flight_date", "origin"
    )
    assert rows(routes_df) == [("AAA", 1, 1, None, None), ("BBB", 2, 0, 20.2, 4001.4)]
