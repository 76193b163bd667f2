"""CSV files, damaged years, replaced years and redelivered files, on small made-up inputs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rawrows import airport_lists, carrier_lists, flight_rows
from skymart.plans.extract import multi_year_extract
from skymart.plans.restatement import restate
from skymart.plans.staging import stage_csv_year
from skymart.plans.warehouse import Warehouse, build_warehouse
from skymart.schemas import SOURCE_YEARS, STAGED_FLIGHT

CARRIERS = [("XA", "Alpha Air")]
AIRPORTS = [("AAA", "Alpha", "A", "S1"), ("BBB", "Bravo", "B", "S2")]


def flight(year, day="5", delay="1", cancelled="0"):
    return (str(year), "1", day, "XA", "N1", "AAA", "BBB", "100", delay, delay, "08:00:00", cancelled, "")


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def test_each_year_is_staged_from_its_own_csv_files(spark, scratch):
    names = "YEAR,MONTH,DAY,AIRLINE,TAIL_NUMBER,ORIGIN_AIRPORT,DESTINATION_AIRPORT,DISTANCE,ARRIVAL_DELAY,DEPARTURE_DELAY,DEPARTURE_TIME,CANCELLED,CANCELLATION_REASON\n"
    for year in (2015, 2022):
        folders = [f"{scratch}/{year}/{name}" for name in ("flights", "carriers", "airports")]
        write(folders[0] + "/01.csv", names + '"' + '","'.join(flight(year)) + '"\n' + ",".join(flight(year, day="x")) + "\n")
        write(folders[1] + "/list.csv", "AIRLINE,IATA_CODE\nAlpha Air,XA\n")
        write(folders[2] + "/list.csv", "IATA_CODE,AIRPORT,CITY,STATE,COUNTRY\nAAA,Alpha,A,S1,\nBBB,Bravo,B,S2,\n")
        layout = stage_csv_year(spark, *folders, year, f"{scratch}/staging")
    assert sorted(r.SourceYear for r in spark.read.parquet(layout.flights).collect()) == [2015, 2022]
    assert sorted(tuple(r) for r in spark.read.parquet(layout.path("flight_rejects")).select("SourceYear", "line_no", "reason").collect()) == [(y, 1, "DAY:malformed") for y in (2015, 2022)]


def staged(spark, path, rows=400):
    """Staged lists, and flights stored at ``path``, with ``rows`` flights a year."""
    lists = [(y, c) for y in SOURCE_YEARS for c in ("AAA", "BBB")]
    airports = spark.createDataFrame([(y, c, c, c, "TX") for y, c in lists], "SourceYear int, IATA_CODE string, AIRPORT string, CITY string, STATE string")
    carriers = spark.createDataFrame([(y, "XA", f"Name {y}") for y in SOURCE_YEARS], "SourceYear int, IATA_CODE string, AIRLINE string")
    flights = [(y, i, y, 1, 1 + i % 28, "XA", f"N{i * 7919}", "AAA", "BBB", i, i, i, False, "08:00:00", None) for y in SOURCE_YEARS for i in range(1, rows + 1)]
    spark.createDataFrame(flights, STAGED_FLIGHT).coalesce(1).write.partitionBy("SourceYear").parquet(path)
    return carriers, airports, spark.read.schema(STAGED_FLIGHT).parquet(path)


def files(folder):
    return {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns for d, _, names in os.walk(folder) for n in names}


def test_a_year_with_damaged_data_pages_fails_alone_and_is_added_later(spark, scratch):
    path = scratch + "/flights"
    tables = staged(spark, path)
    folder = path + "/SourceYear=2022"
    part = next(n for n in os.listdir(folder) if n.endswith(".parquet"))
    os.remove(f"{folder}/.{part}.crc")
    with open(f"{folder}/{part}", "r+b") as f:
        whole = f.read()
        f.seek(4)
        f.write(b"\xff" * 600)  # damaged on purpose: the footer stays as it is
    _, loaded, skipped = multi_year_extract(spark, path, SOURCE_YEARS)
    assert (loaded, skipped) == ({2015: 400, 2023: 400}, [2022])

    wh = Warehouse(spark, scratch + "/wh")
    assert build_warehouse(spark, *tables, wh.root).skipped == [2022]
    first = {tuple(r) for r in wh.facts.collect()}
    before = files(wh.root + "/fact_flight/SourceYear=2015")
    with open(f"{folder}/{part}", "wb") as f:
        f.write(whole)
    spark.catalog.refreshByPath(path)
    build_warehouse(spark, *tables, wh.root, [2022])
    assert [(r.SourceYear, r.least, r.most) for r in wh.facts.groupBy("SourceYear").agg(F.min("FlightID").alias("least"), F.max("FlightID").alias("most")).orderBy("least").collect()] == [(2015, 1, 400), (2023, 401, 800), (2022, 801, 1200)]
    assert first < {tuple(r) for r in wh.facts.collect()} and files(wh.root + "/fact_flight/SourceYear=2015") == before
    assert [(r.run, r.SourceYear) for r in wh.runs.filter("measure = 'skipped'").collect()] == [(1, 2022)]

    none = tables[2].filter("SourceYear != 2022")
    build_warehouse(spark, tables[0], tables[1], none, wh.root, [2022])
    assert wh.facts.filter("SourceYear = 2022").count() == 0 and files(wh.root + "/fact_flight/SourceYear=2015") == before


def test_unresolved_flights_leave_no_gap_in_fact_ids(spark, scratch):
    carriers, airports, flights = staged(spark, scratch + "/flights", rows=5)
    flights = flights.withColumn("ORIGIN_AIRPORT", F.when(F.col("FLIGHT_ID") == 2, "???").otherwise(F.col("ORIGIN_AIRPORT")))
    summary = build_warehouse(spark, carriers, airports, flights, scratch + "/wh")
    assert sorted(r.FlightID for r in Warehouse(spark, scratch + "/wh").facts.collect()) == list(range(1, 13))
    assert {y: (c["facts"], c["unresolved"], c["new_airlines"], c["new_airports"]) for y, c in summary.years.items()} == {2015: (4, 1, 1, 2), 2022: (4, 1, 0, 0), 2023: (4, 1, 0, 0)}
    assert summary.facts_total == 12 and summary.years[2015]["new_dates"] == 5


def test_only_changed_months_are_restated(spark, scratch):
    first, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    lines = flight_rows(spark, [flight(2015), flight(2022, delay="-3"), flight(2022, delay="-4"), flight(2023)], received=first)
    again = flight_rows(spark, [flight(2022, delay="-3"), flight(2022, delay="-5"), flight(2022, delay="", cancelled="1")], received=later)
    lists = carrier_lists(spark, {y: CARRIERS for y in SOURCE_YEARS}), airport_lists(spark, {y: AIRPORTS for y in SOURCE_YEARS})
    changed = restate(spark, lines.union(again), *lists, scratch, list(SOURCE_YEARS)).collect()
    assert [tuple(r) for r in changed] == [("XA", 2022, 1, 2, 3, 0, 1, -3, -4)]
    assert restate(spark, lines, *lists, scratch + "/once", list(SOURCE_YEARS)).count() == 0
