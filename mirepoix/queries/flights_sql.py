"""Reference SQL for the flight queries."""

from mirepoix.queries.inputs_sql import FLIGHT_CTES, build_with_clause

_FLIGHT_CTES = build_with_clause(
    FLIGHT_CTES,
    """filtered AS (
    SELECT request_id, c.* EXCLUDE is_known FROM capacity_requests r JOIN capacity c
        ON coalesce(origin, '') IN ('', origin_iata, origin_icao)
        AND coalesce(destination, '') IN ('', destination_iata, destination_icao)
        AND coalesce(r.flight_date, '') IN ('', c.flight_date)
    WHERE coalesce(r.flight_date, '') IN ('', strftime(try_strptime(r.flight_date, '%Y-%m-%d'), '%Y-%m-%d')))""",
)
_CAPACITY_SUMS = (
    "sum(volume_m3) AS total_volume_m3, sum(payload_kg) AS total_payload_kg"
)

LATEST_EVENT_PER_FLIGHT = _FLIGHT_CTES + "SELECT * FROM capacity_flights"
ENRICH_CAPACITY = _FLIGHT_CTES + "SELECT * EXCLUDE is_known FROM capacity"
FILTER_CAPACITY = _FLIGHT_CTES + "SELECT * FROM filtered"

UPSERT_FLIGHTS = (
    _FLIGHT_CTES
    + """
SELECT * EXCLUDE is_known, if(flight_id IN (SELECT flight_id FROM first_load), 'replaced', 'inserted') AS outcome
FROM second_load
UNION ALL
SELECT * EXCLUDE is_known, 'kept' FROM first_load ANTI JOIN second_load USING (flight_id)"""
)

DAILY_ROUTE_SUMMARY = (
    _FLIGHT_CTES
    + f"""
SELECT request_id, flight_date, count(*) AS total_flights, {_CAPACITY_SUMS} FROM filtered
WHERE request_id IN (SELECT request_id FROM capacity_requests WHERE origin <> '' AND destination <> '') GROUP BY ALL"""
)

ROUTE_CAPACITY_ALL = _FLIGHT_CTES + f"""
SELECT flight_date, if(origin_iata = '', origin_icao, origin_iata) AS origin,
    if(destination_iata = '', destination_icao, destination_iata) AS destination,
    count(*) AS total_flights, count(*) FILTER (NOT is_known) AS unknown_flights, {_CAPACITY_SUMS}
FROM capacity GROUP BY ALL"""

UNKNOWN_EQUIPMENT_REPORT = _FLIGHT_CTES + """
SELECT equipment, count(*) AS flight_count, count(DISTINCT nullif(operator, '')) AS operator_count,
    count(*) / (SELECT count(*) FROM capacity) AS flight_share
FROM capacity WHERE NOT is_known GROUP BY equipment"""
