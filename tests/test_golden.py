"""A ten-flight example worked out by hand, through staging, the warehouse and the reports."""

import pytest

from rawrows import airport_lists, carrier_lists, flight_rows
from skymart.operators import reports
from skymart.plans.staging import stage_sources
from skymart.plans.warehouse import Warehouse, build_warehouse

FLIGHTS = [
    ("2022", "1", "5", "XA", "N1", "AAA", "BBB", "100", "-3", "3", "08:15:00", "0", ""),
    ("2022", "1", "5", "XA", "N1", "AAA", "BBB", "100", "-4.0", "4.0", "9:05:00", "0", ""),
    ("2022", "1", "6", "XA", "N2", "AAA", "BBB", "100", "", "", "", "1", "B"),
    ("2022", "2", "5", "XB", "N3", "CCC", "BBB", "250", "10", "12", "23:59:59", "", ""),
    ("2022", "2", "7", "XB", "N3", "BBB", "AAA", "100", "", "", "null", "1", "A"),
    ("2022", "2", "8", "ZZ", "N4", "AAA", "BBB", "100", "1", "1", "10:00:00", "0", ""),
    ("2022", "2", "8", "XA", "N4", "AAA", "bbb", "100", "1", "1", "10:00:00", "0", ""),
    ("2023", "1", "5", "XA", "N1", "BBB", "CCC", "250", "7", "0", "12:00:00.123", "0", ""),
    ("2023", "1", "6", "XC", "N5", "BBB", "CCC", "250", "8", "-1", "24:00:00", "0", ""),
    ("2023", "1", "6", "XB", "N3", "AAA", "BBB", "100", "5", "5", "06:00:00", "0", ""),
]
AIRPORTS = [("AAA", "Central", "Aton", "S1"), ("BBB", "Harbor", "Beeton", "S2"), ("CCC", "Central", "Ceeton", "S3")]


@pytest.fixture(scope="module")
def wh(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    layout = stage_sources(
        spark,
        flight_rows(spark, FLIGHTS),
        carrier_lists(spark, {2022: [("XA", "Alpha Air"), ("XB", "Beta Air")], 2023: [("XA", "Alpha Renamed"), ("XC", "Gamma Air")]}),
        airport_lists(spark, {2022: AIRPORTS, 2023: AIRPORTS}),
        root + "/staging",
    )
    read = spark.read.parquet
    build_warehouse(spark, read(layout.carriers), read(layout.airports), read(layout.flights), root + "/wh", years=(2022, 2023))
    return Warehouse(spark, root + "/wh")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_load(wh):
    assert wh.facts.count() == 7
    assert wh.dim_date.count() == 6
    assert wh.dim_airport.count() == 3
    assert rows(wh.dim_airline.orderBy("AirlineKey").select("AirlineKey", "IATA_CODE", "Airline")) == [
        (1, "XA", "Alpha Air"), (2, "XB", "Beta Air"), (3, "XC", "Gamma Air"),
    ]
    times = sorted(t for (t,) in rows(wh.facts.select("DepartureTime")) if t)
    assert times == ["08:15:00.0000000", "23:59:59.0000000"]


def test_reports(wh):
    assert rows(reports.route_avg_delay(wh, more_than=0)) == [
        ("Central", "S3", "Harbor", "S2", 10), ("Harbor", "S2", "Central", "S3", 7),
        ("Central", "S1", "Harbor", "S2", -3), ("Harbor", "S2", "Central", "S1", None),
    ]
    assert rows(reports.airport_role_delay(wh, more_than=0)) == [
        ("Central", "S3", "Origin", 12, 1), ("Central", "S3", "Destination", 7, 2),
        ("Central", "S1", "Origin", 3, 3), ("Harbor", "S2", "Destination", 1, 4),
        ("Harbor", "S2", "Origin", 0, 3), ("Central", "S1", "Destination", None, 1),
    ]
    assert rows(reports.route_total_distance(wh)) == [("Harbor", "Central", 600), ("Central", "Harbor", 550)]
    assert rows(reports.route_cancel_rate(wh, more_than=0)) == [("Harbor", "Central", 100 / 3), ("Central", "Harbor", 25.0)]
    assert rows(reports.airline_monthly_delay(wh)) == [
        ("Alpha Air", 2022, 1, -3, 3), ("Beta Air", 2022, 2, 10, 12), ("Gamma Air", 2023, 1, 8, -1), ("Alpha Air", 2023, 1, 7, 0),
    ]
    assert rows(reports.airline_monthly_flights(wh)) == [
        ("Alpha Air", 2022, 1, 3), ("Beta Air", 2022, 2, 2), ("Alpha Air", 2023, 1, 1), ("Gamma Air", 2023, 1, 1),
    ]
    assert rows(reports.airline_monthly_cancel_rate(wh, more_than=0)) == [
        ("Alpha Air", 2022, 1, 100 / 3), ("Beta Air", 2022, 2, 50.0), ("Alpha Air", 2023, 1, 0.0), ("Gamma Air", 2023, 1, 0.0),
    ]
    assert rows(reports.dest_state_cancel_rate(wh, more_than=0)) == [("S1", 100.0), ("S2", 25.0), ("S3", 0.0)]
    assert rows(reports.daily_cancellations(wh)) == [(6, 1), (7, 1), (5, 0)]
