"""Streamed deliveries of made-up flight files, in any order and with restarts, end in the same tables."""

import datetime as dt
from types import SimpleNamespace

import pytest

from rawrows import flight_rows
from skymart.streaming import staging
from skymart.streaming.batches import BatchTables

FIRST, SECOND, LATE = dt.datetime(2023, 2, 3, 0, 30), dt.datetime(2023, 2, 20, 23, 30), dt.datetime(2023, 9, 1)


def line(day, carrier="XA"):
    return ("2023", "1", str(day), carrier, "N1", "AAA", "BBB", "100", "1", "1", "08:00:00", "0", "")


def deliveries(spark):
    """Three deliveries of one file: the second moves a flight and drops one, the last comes far too late."""
    return {
        "first": flight_rows(spark, [line(1), line(2), line(3)], received=FIRST),
        "second": flight_rows(spark, [line(1), line(4, "XB"), line(4, "XB")], received=SECOND).filter("line_no < 2"),
        "late": flight_rows(spark, [line(5)], received=LATE),
    }


def run(spark, scratch, order, start):
    """Land one delivery after the other, restarting the stream for each."""
    tables = BatchTables(spark, f"{scratch}/tables")
    given = deliveries(spark)
    for name in order:
        rows = given[name]
        rows.unionByName(rows).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        start(staging.delivery_stream(spark, f"{scratch}/landing", 1), tables, f"{scratch}/checkpoint").awaitTermination()
    return tables


@pytest.mark.parametrize("order", [("first", "second", "late"), ("late", "second", "first"), ("second", "first", "second")])
def test_latest_delivery_replaces_a_file(spark, scratch, order):
    carriers = spark.createDataFrame([(2023, "XA", "Alpha"), (2023, "XB", "Beta")], "SourceYear int, IATA_CODE string, AIRLINE string")
    airports = spark.createDataFrame([(2023, "AAA"), (2023, "BBB")], "SourceYear int, IATA_CODE string")
    tables = run(spark, scratch, order, lambda s, t, c: staging.start_staging_stream(s, carriers, airports, t, c))
    want = [(0, 5, "XA")] if "late" in order else [(0, 1, "XA"), (1, 4, "XB")]
    for _ in range(2):
        got = staging.staged_lines(tables).select("line_no", "DAY", "AIRLINE").collect()
        assert sorted(map(tuple, got)) == want
        assert staging.airline_monthly_flights(tables).groupBy().sum("flights").first()[0] == len(want)
        tables.merge(["flights", "monthly"])


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
@pytest.mark.parametrize("order", [("first", "second", "late"), ("late", "second", "first")])
def test_daily_counts_leave_out_late_lines_only(spark, scratch, order, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        tables = run(spark, scratch, order, lambda s, t, c: staging.start_daily_counts_stream(s, t, c, days_allowed=48))
        got = [(r.flight_date.day, r.flights) for r in staging.daily_flights(tables).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # The second delivery came 50 days after 1 January, 49 after the 2nd, 48 after the 3rd.
    assert sorted(got) == [(1, 1), (2, 1), (4, 1)]


def test_hourly_volume_counts_every_delivered_row(spark, scratch):
    tables = run(spark, scratch, ("second", "first"), staging.start_hourly_volume_stream)
    got = sorted((r.window_start, r.lines, r.files) for r in staging.hourly_volume(tables).collect())
    assert got == [(FIRST.replace(minute=0), 6, 1), (SECOND.replace(minute=0), 4, 1)]


def test_counting_streams_read_only_their_columns(spark):
    tables = SimpleNamespace(start=lambda stream, *_: set(stream.columns))
    lines = flight_rows(spark, [line(1)])
    assert staging.start_hourly_volume_stream(lines, tables, "") == {"src_file", "received_at"}
    assert staging.start_daily_counts_stream(lines, tables, "") == {"src_file", "received_at", "line_no", "YEAR", "MONTH", "DAY"}
