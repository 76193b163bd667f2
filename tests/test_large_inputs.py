"""Steps over all flight lines stay even and read them once (made-up flights)."""

import datetime as dt
import re
from types import SimpleNamespace

from rawrows import airport_lists, carrier_lists, flight_rows
from skymart.operators.audits import duplicate_flight_rows
from skymart.operators.codes import airport_id_crosswalk
from skymart.operators.reports import carrier_like_for_like_delay
from skymart.plans import jobs
from skymart.plans.staging import stage_sources
from skymart.sources import raw
from test_plans import plan_text

AIRPORTS = [("AAA", "Alpha", "A", "S1"), ("BBB", "Bravo", "B", "S2")]


def flight(day="5", origin="AAA"):
    return ("2022", "1", day, "XA", "N1", origin, "BBB", "100", "1", "1", "08:00:00", "0", "")


def test_classified_lines_are_stored_with_their_place(spark, scratch):
    lines = flight_rows(spark, [flight(), flight(day="x"), flight(origin="??"), flight()])
    layout = stage_sources(spark, lines, carrier_lists(spark, {2022: [("XA", "Alpha Air")]}), airport_lists(spark, {2022: AIRPORTS}), scratch)
    stored = spark.read.parquet(layout.path("lines")).orderBy("line_no").collect()
    assert [(r.status, r.place, r.t_MONTH) for r in stored] == [("staged", 1, 1), ("rejected", 1, 1), ("orphaned", 1, 1), ("staged", 2, 1)]
    assert sorted((r.SourceYear, r.FLIGHT_ID) for r in spark.read.parquet(layout.flights).collect()) == [(2022, 1), (2022, 2)]


def test_a_file_of_many_lines_is_numbered_across_tasks(spark, scratch):
    one = flight_rows(spark, [flight()]).drop("line_no")
    lines = one.crossJoin(spark.range(100_000).withColumnRenamed("id", "line_no"))
    layout = stage_sources(spark, lines, carrier_lists(spark, {2022: [("XA", "Alpha Air")]}), airport_lists(spark, {2022: AIRPORTS}), scratch)
    stored = spark.read.parquet(layout.path("lines"))
    assert stored.select("line_chunk").distinct().count() > 1
    assert stored.filter("place > 50000").count() == 0
    ids = spark.read.parquet(layout.flights).selectExpr("min(FLIGHT_ID)", "max(FLIGHT_ID)", "count(distinct FLIGHT_ID)").first()
    assert tuple(ids) == (1, 100_000, 100_000)


def test_repeated_lines_are_counted_in_even_parts(spark):
    copies = duplicate_flight_rows(flight_rows(spark, [flight()]).union(flight_rows(spark, [flight(), flight()])))
    assert [(r.line_no, r.copies) for r in copies.collect()] == [(0, 2)]
    assert copies.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_airport_ids_are_found_from_stored_counts(spark):
    lists = spark.createDataFrame([(2022, "XA")], "SourceYear int, IATA_CODE string"), spark.createDataFrame([(2022, "AAA"), (2022, "BBB")], "SourceYear int, IATA_CODE string")
    known, coded = flight(), list(flight(day="6", origin="10001"))
    coded[6] = "10002"
    found = airport_id_crosswalk(flight_rows(spark, [known, coded]).selectExpr("*", "'7' AS FLIGHT_NUMBER"), *lists)
    assert sorted((r.airport_id, r.IATA_CODE, r.votes) for r in found.collect()) == [("10001", "AAA", 1), ("10002", "BBB", 1)]
    assert "received_at" not in plan_text(found)


def test_very_many_lines_are_dealt_out_to_more_tasks(spark, monkeypatch):
    lines = flight_rows(spark, [flight()] * 100)
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(raw, "LINES_PER_TASK", 100 // (2 * usual))
    current = raw.current_lines(lines)
    assert current.rdd.getNumPartitions() == 100 // raw.LINES_PER_TASK > usual
    assert sorted(r.line_no for r in current.collect()) == list(range(100))


def test_airlines_are_compared_in_groups_per_month(spark):
    flights = [("A", 1, 20220101, 10), ("A", 1, 20220102, 20), ("B", 2, 20220103, 3), ("B", 2, 20220201, 99)]
    facts = spark.createDataFrame(flights, "code string, AirlineKey int, DateKey int, ArrivalDelay int").selectExpr("*", "1 AS OriginAirportKey", "2 AS DestAirportKey", "false AS CancelledFlag")
    dates = facts.selectExpr("DateKey", "DateKey DIV 10000 AS Year", "DateKey DIV 100 % 100 AS Month")
    airlines = spark.createDataFrame([(1, "A"), (2, "B")], "AirlineKey int, IATA_CODE string")
    found = carrier_like_for_like_delay(SimpleNamespace(facts=facts, dim_date=dates, dim_airline=airlines))
    assert sorted(map(tuple, found.collect())) == [("A", 2, 15.0, 3.0), ("B", 1, 3.0, 15.0)]
    assert not re.search(r"Aggregate\(keys=\[[^]]*DateKey", plan_text(found))


def test_jobs_that_need_only_the_lists_stage_no_flights(spark, scratch, monkeypatch):
    flight_rows(spark, [flight()]).write.parquet(f"{scratch}/flight_rows.parquet")
    carrier_lists(spark, {2022: [("XA", "Alpha Air")]}).write.parquet(f"{scratch}/carrier_lists.parquet")
    airport_lists(spark, {2022: AIRPORTS}).write.parquet(f"{scratch}/airport_lists.parquet")
    monkeypatch.delattr(jobs, "stage_sources")
    assert jobs.head_rows(spark, scratch).count() == 1
    assert [r.IATA_CODE for r in jobs.staged_lists(spark, scratch)[0].collect()] == ["XA"]


def test_first_deliveries_are_found_without_a_shuffle_of_lines(spark):
    lines = flight_rows(spark, [flight()]).union(flight_rows(spark, [flight(), flight()], received=dt.datetime(2024, 2, 1)))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        first = raw.first_deliveries(lines)
        assert [(r.line_no, r.received_at.month) for r in first.collect()] == [(0, 1)]
        assert "SortMergeJoin" not in plan_text(first)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
