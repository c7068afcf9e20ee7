"""Reference implementations of the flight event, flight and capacity queries."""

from __future__ import annotations

import csv
import re
from datetime import date
from functools import cached_property

from tests.naive.basics import Tables, group, load_json

# Fields of an event CSV row, and the sort key used to select the latest event per flight.
FIELDS = (
    "address altitude callsign event_date destination_iata destination_icao equipment event flight flight_id latitude "
    "longitude operator origin_iata origin_icao registration event_time"
).split()
DETAIL_FIELDS = "origin_iata origin_icao destination_iata destination_icao equipment operator registration".split()
ORDER_FIELDS = ["event_date", "event_time", "flight", *DETAIL_FIELDS]
AIRCRAFT_FIELDS = (
    "code_icao code_iata full_name category average_speed_mph volume payload".split()
)


def parse_events(content: str):
    for line in re.split("\r?\n", content)[1:]:
        values = next(csv.reader([line], delimiter=";"))
        event = dict(zip(FIELDS, values))
        if len(values) != len(FIELDS) or not re.fullmatch(
            "([+-]?[0-9]+)?", event["altitude"]
        ):
            continue
        if all(
            re.fullmatch(r"([+-]?[0-9]+(\.[0-9]+)?)?", event[name])
            for name in ("latitude", "longitude")
        ):
            for name, cast in (
                ("altitude", int),
                ("latitude", float),
                ("longitude", float),
            ):
                event[name] = cast(event[name]) if event[name] else None
            if -(2**31) <= (event["altitude"] or 0) < 2**31:
                yield event


def build_flights(events: list[dict]) -> list[dict]:
    events_by_flight = group(
        (event["flight_id"], [event[name] or "" for name in ORDER_FIELDS])
        for event in events
        if event["flight_id"]
    )
    latest_events = {
        flight_id: max(values) for flight_id, values in events_by_flight.items()
    }
    return [
        {
            "flight_id": flight_id,
            "number": number,
            "date": day,
            **dict(zip(DETAIL_FIELDS, details)),
        }
        for flight_id, (day, _, number, *details) in latest_events.items()
    ]


def join_aircraft_capacity(
    flights: list[dict], aircraft: dict[str, dict]
) -> list[dict]:
    defaults = {
        "full_name": "Unknown Aircraft",
        "category": "unknown_aircraft",
        "volume": None,
        "payload": None,
    }
    return [
        flight
        | {
            name: aircraft.get(flight["equipment"] or None, defaults)[name]
            for name in defaults
        }
        for flight in flights
    ]


def sums(flights: list[dict]) -> list[float | None]:
    measures = (
        [flight[name] for flight in flights if flight[name] is not None]
        for name in ("volume", "payload")
    )
    return [sum(values) if values else None for values in measures]


def is_valid_date(text: str) -> bool:
    try:
        return date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


class Flights(Tables):
    @cached_property
    def stored_types(self) -> dict[str, dict]:
        return {row["code_icao"]: row for row in self.table("aircraft_types")}

    @cached_property
    def delivered_types(self) -> dict[str, dict]:
        records = [
            load_json(row["json_text"])
            for row in sorted(self.table("aircraft_lines"), key=lambda r: r["line_no"])
        ]
        field_types = dict(zip(AIRCRAFT_FIELDS, [(str,)] * 4 + [(float, int)] * 3))
        return {
            record["code_icao"]: {
                name: types[0](record[name]) for name, types in field_types.items()
            }
            for record in records
            if isinstance(record, dict)
            and all(
                type(record.get(name)) in types for name, types in field_types.items()
            )
        }

    @cached_property
    def deliveries(self) -> dict[str, list[dict]]:
        return group(
            (row["file_name"], row)
            for row in sorted(self.table("event_files"), key=lambda r: r["delivery_no"])
        )

    @cached_property
    def capacity(self) -> list[dict]:
        return join_aircraft_capacity(self.latest_event_per_flight(), self.stored_types)

    def is_unknown(self, flight: dict) -> bool:
        return (flight["equipment"] or None) not in self.stored_types

    def passing(self, request: dict) -> list[dict]:
        flights, day = self.capacity, request["flight_date"]
        for endpoint in ("origin", "destination"):
            flights = [
                f
                for f in flights
                if not request[endpoint]
                or request[endpoint] in (f[f"{endpoint}_iata"], f[f"{endpoint}_icao"])
            ]
        return [
            flight
            for flight in flights
            if not day or (flight["date"] == day and is_valid_date(day))
        ]

    def read_event_csv(self):
        return [
            (row["delivery_no"], *e.values())
            for row in self.table("event_files")
            for e in parse_events(row["content"])
        ]

    def read_aircraft_ndjson(self):
        return self.delivered_types.values()

    def ingest_files_once(self):
        for file_name, (loaded, *skipped) in self.deliveries.items():
            flight_ids = [
                event["flight_id"] for event in parse_events(loaded["content"])
            ]
            yield file_name, loaded["delivery_no"], len(skipped), len(flight_ids), len(
                set(flight_ids) - {""}
            )

    def export_capacity_csv(self):
        events = [
            event
            for loaded, *_ in self.deliveries.values()
            for event in parse_events(loaded["content"])
        ]
        return join_aircraft_capacity(build_flights(events), self.delivered_types)

    def latest_event_per_flight(self):
        return build_flights(self.table("flight_events"))

    def enrich_capacity(self):
        return self.capacity

    def upsert_flights(self):
        batches = group(
            (event["source_file"] < "2024-05-13", event)
            for event in self.table("flight_events")
        )
        existing, incoming = (
            {f["flight_id"]: f for f in build_flights(batches.get(is_initial, []))}
            for is_initial in (True, False)
        )
        for flight in join_aircraft_capacity(
            list((existing | incoming).values()), self.stored_types
        ):
            flight_id = flight["flight_id"]
            yield *flight.values(), (
                "kept"
                if flight_id not in incoming
                else "replaced" if flight_id in existing else "inserted"
            )

    def upsert_aircraft(self):
        for old, new in zip(
            self.capacity,
            join_aircraft_capacity(
                self.capacity, self.stored_types | self.delivered_types
            ),
        ):
            if old != new:
                yield new["flight_id"], new["equipment"], *list(new.values())[-4:], old[
                    "volume"
                ], old["payload"]

    def filter_capacity(self):
        return [
            (r["request_id"], *f.values())
            for r in self.table("capacity_requests")
            for f in self.passing(r)
        ]

    def daily_route_summary(self):
        for request in self.table("capacity_requests"):
            if request["origin"] and request["destination"]:
                flights_by_day = group(
                    (flight["date"], flight) for flight in self.passing(request)
                )
                yield from (
                    (request["request_id"], day, len(flights), *sums(flights))
                    for day, flights in flights_by_day.items()
                )

    def route_capacity_all(self):
        flights_by_route = group(
            (
                (
                    f["date"],
                    f["origin_iata"] or f["origin_icao"],
                    f["destination_iata"] or f["destination_icao"],
                ),
                f,
            )
            for f in self.capacity
        )
        return [
            (*route, len(flights), sum(map(self.is_unknown, flights)), *sums(flights))
            for route, flights in flights_by_route.items()
        ]

    stream_route_capacity = route_capacity_all

    def unknown_equipment_report(self):
        operators_by_code = group(
            (flight["equipment"], flight["operator"])
            for flight in self.capacity
            if self.is_unknown(flight)
        )
        return [
            (
                code,
                len(operators),
                len(set(operators) - {""}),
                len(operators) / len(self.capacity),
            )
            for code, operators in operators_by_code.items()
        ]
