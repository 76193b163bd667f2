"""Builders of small raw delivery tables for tests (made-up carriers, airports and flights)."""

from __future__ import annotations

import datetime as dt

FLIGHT_HEADER = [
    "YEAR", "MONTH", "DAY", "AIRLINE", "TAIL_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
    "DISTANCE", "ARRIVAL_DELAY", "DEPARTURE_DELAY", "DEPARTURE_TIME", "CANCELLED", "CANCELLATION_REASON",
]
DELIVERY = "src_file string, line_no bigint, source_year int, received_at timestamp_ntz"


def flight_rows(spark, rows, year_of=lambda r: int(r[0]), received=dt.datetime(2024, 1, 1)):
    """Raw flight lines, one file per source year; ``rows`` are 13 text fields each."""
    out, pos = [], {}
    for r in rows:
        y = year_of(r)
        path = f"flights/{y}/01/flights_{y}_01_000.csv"
        n = pos.get(path, 0)
        pos[path] = n + 1
        out.append((path, n, y, received, *r))
    schema = DELIVERY + ", " + ", ".join(f"{c} string" for c in FLIGHT_HEADER)
    return spark.createDataFrame(out, schema)


def carrier_lists(spark, by_year):
    out = []
    for y, pairs in by_year.items():
        for i, (code, name) in enumerate(pairs):
            out.append((f"lists/{y}/airlines_{y}.csv", i, y, dt.datetime(y, 1, 2), code, name))
    return spark.createDataFrame(out, DELIVERY + ", IATA_CODE string, AIRLINE string")


def airport_lists(spark, by_year):
    out = []
    for y, rows in by_year.items():
        for i, (code, name, city, state) in enumerate(rows):
            out.append((f"lists/{y}/airports_{y}.csv", i, y, dt.datetime(y, 1, 2), code, name, city, state, "US", None, None))
    return spark.createDataFrame(
        out,
        DELIVERY + ", IATA_CODE string, AIRPORT string, CITY string, STATE string, COUNTRY string, LATITUDE string, LONGITUDE string",
    )
