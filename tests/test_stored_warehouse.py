"""Jobs on stored warehouses: reports, versions of names, repaired flights and comparisons, on small made-up inputs."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rawrows import flight_rows
from skymart.operators import reports
from skymart.operators.codes import airport_id_crosswalk, repaired_codes
from skymart.operators.reports import fact_differences
from skymart.operators.staging import classified_lines, stage_flights
from skymart.plans.published import publish_reports, published_rows
from skymart.plans.recovery import recover_flights
from skymart.plans.versions import build_versioned_warehouse, version_usage
from skymart.plans.warehouse import Warehouse, build_warehouse

CARRIER = "SourceYear int, IATA_CODE string, AIRLINE string"
AIRPORT = "SourceYear int, IATA_CODE string, AIRPORT string, CITY string, STATE string"


def flight(year, day=1, origin="AAA", dest="BBB", carrier="XA", distance="100"):
    return (str(year), "1", str(day), carrier, "N1", origin, dest, distance, "10", "1", "08:00:00", "0", "")


@pytest.fixture(scope="module")
def lists(spark):
    """Two years' lists: XB and CCC are listed in 2022 only."""
    carriers = [(2015, "XA", "Alpha"), (2022, "XA", "Alpha"), (2022, "XB", "Beta")]
    airports = [(y, c, f"{c} Field", c, "S1") for y in (2015, 2022) for c in ("AAA", "BBB")] + [(2022, "CCC", None, None, None)]
    return spark.createDataFrame(carriers, CARRIER), spark.createDataFrame(airports, AIRPORT)


def load(spark, lists, rows, target, years=(2015, 2022)):
    build_warehouse(spark, *lists, stage_flights(flight_rows(spark, rows), *lists), target, years)
    return Warehouse(spark, target)


def test_reports_need_only_the_stored_warehouse(spark, lists, scratch):
    load(spark, lists, [flight(2015)] * 51 + [flight(2022, 2, dest="CCC")], f"{scratch}/warehouse")
    publish_reports(Warehouse(spark.newSession(), f"{scratch}/warehouse"), f"{scratch}/reports")
    got = {tuple(r) for r in published_rows(spark, f"{scratch}/reports").collect()}
    assert got == {
        ("route_avg_delay", "AAA Field", "S1", "BBB Field", "S1", 10.0, None),
        ("airport_role_delay", "AAA Field", "S1", "Origin", None, 1.0, 52.0),
        ("airport_role_delay", "BBB Field", "S1", "Destination", None, 10.0, 51.0),
        ("route_total_distance", "AAA Field", "BBB Field", None, None, 5100.0, None),
        ("route_total_distance", "AAA Field", None, None, None, 100.0, None),
        ("route_cancel_rate", "AAA Field", "BBB Field", None, None, 0.0, None),
        ("airline_monthly_delay", "Alpha", "2015", "1", None, 10.0, 1.0),
        ("airline_monthly_delay", "Alpha", "2022", "1", None, 10.0, 1.0),
        ("airline_monthly_flights", "Alpha", "2015", "1", None, 51.0, None),
        ("airline_monthly_flights", "Alpha", "2022", "1", None, 1.0, None),
        ("dest_state_cancel_rate", "S1", None, None, None, 0.0, None),
        ("daily_cancellations", "1", None, None, None, 0.0, None),
        ("daily_cancellations", "2", None, None, None, 0.0, None),
    }


def test_a_changed_name_starts_a_version(spark, scratch):
    carriers = [(2015, "XA", "Alpha"), (2022, "XA", "Alpha "), (2023, "XA", "Alpha"), (2015, "XB", None), (2023, "XB", None)]
    airports = [(y, c, c, None, "S1" if y < 2023 else "S2") for y in (2015, 2022, 2023) for c in ("AAA", "BBB")]
    lists = spark.createDataFrame(carriers, CARRIER), spark.createDataFrame(airports, AIRPORT)
    flights = [flight(2015), flight(2022), flight(2023), flight(2023, dest="AAA"), flight(2023, carrier="XB")]
    build_versioned_warehouse(spark, *lists, stage_flights(flight_rows(spark, flights), *lists), scratch + "/w")
    got = sorted((tuple(r) for r in version_usage(spark, scratch + "/w").collect()), key=lambda r: r[:3])
    assert got == [
        ("airline", "XA", 1, "Alpha", None, None, 2015, 2015, False, 1),
        ("airline", "XA", 2, "Alpha ", None, None, 2022, 2022, False, 1),
        ("airline", "XA", 3, "Alpha", None, None, 2023, 2023, True, 2),
        ("airline", "XB", 1, None, None, None, 2015, 2023, True, 1),
        ("airport", "AAA", 1, "AAA", None, "S1", 2015, 2022, False, 2),
        ("airport", "AAA", 2, "AAA", None, "S2", 2023, 2023, True, 3),
        ("airport", "BBB", 1, "BBB", None, "S1", 2015, 2022, False, 2),
        ("airport", "BBB", 2, "BBB", None, "S2", 2023, 2023, True, 2),
    ]


def test_flights_with_known_numbers_reveal_airport_ids(spark, lists):
    numbered = [
        (flight(2015), "1"), (flight(2022), "1"), (flight(2022, distance="100.0"), "1"),
        (flight(2022, dest="CCC"), "2"), (flight(2022, origin="CCC"), "2"),  # two routes: not clear
        (flight(2015, origin="10001", dest="10002"), "1"), (flight(2015, origin="10002", dest="10001"), "2"),
        (flight(2015, origin="10001", dest="10003"), None), (flight(2015, origin="10004", dest="BBB"), "1"),
        (flight(2015, origin="10005", dest="10001", carrier="??"), "1"), (flight("x", origin="10006", dest="10001"), "1"),
    ]
    rows = [(*row, number) for row, number in numbered]
    plain = flight_rows(spark, [r[:13] for r in rows], year_of=lambda r: 2022 if r[0] == "2022" else 2015)
    numbers = F.map_from_arrays(*[F.array(*map(F.lit, side)) for side in zip(*[(f"{f}-{n}", v or "") for f, n, v in places(rows)])])
    raw = plain.withColumn("FLIGHT_NUMBER", numbers[F.concat_ws("-", "source_year", "line_no")])
    got = {tuple(r) for r in airport_id_crosswalk(raw, *lists).collect()}
    assert got == {("10001", "AAA", 1, 1), ("10002", "BBB", 1, 1), ("10003", None, 0, 0), ("10004", None, 0, 0), ("10005", None, 0, 0)}


def places(rows):
    """(source year, position in its file, flight number) of each row."""
    seen = {}
    for row in rows:
        year = 2022 if row[0] == "2022" else 2015
        seen[year] = seen.get(year, -1) + 1
        yield year, seen[year], row[13]


def test_codes_are_repaired_in_turn(spark):
    members = spark.createDataFrame([("AAA",), ("aaa",), ("BBB",)], "IATA_CODE string")
    ids = spark.createDataFrame([("10001", "BBB"), ("10002", None)], "airport_id string, IATA_CODE string")
    codes = spark.createDataFrame([("aaa",), (" aaa\n",), ("\tBbb",), ("10001",), ("10002",), ("A A",), (None,), ("aaa",)], "code string")
    got = {tuple(r) for r in repaired_codes(codes, members, ids).collect()}
    assert got == {("aaa", "aaa"), (" aaa\n", "AAA"), ("\tBbb", "BBB"), ("10001", "BBB")}


def test_recovered_flights_are_added_once(spark, lists, scratch):
    rows = [flight(2015), flight(2015, 2, dest="CCC"), flight(2015, 1, "aaa ", carrier="XB"), flight(2015, 3, dest="ZZZ"), flight(2022), flight(2022, 4, origin="10001")]
    wh = load(spark, lists, rows, f"{scratch}/warehouse")
    before = {tuple(r) for r in wh.facts.collect()}
    orphans = classified_lines(flight_rows(spark, rows), *lists).filter("status = 'orphaned'")
    ids = spark.createDataFrame([("10001", "CCC")], "airport_id string, IATA_CODE string")
    for _ in range(2):
        got = sorted(tuple(r)[0:1] + tuple(r)[2:] for r in recover_flights(wh, orphans, ids).collect())
        assert got == [
            (3, 1, 2015, 20150102, "XA", "AAA", "CCC"),
            (4, 2, 2015, 20150101, "XB", "AAA", "BBB"),
            (5, 1, 2022, 20220104, "XA", "CCC", "BBB"),
        ]
        after = {tuple(r) for r in wh.facts.collect()}
        assert before < after and wh.facts.count() == 5
        assert sorted(r.DateKey for r in wh.dim_date.collect()) == [20150101, 20150102, 20220101, 20220104]
    dropped = wh.runs.filter("measure = 'still_dropped'").groupBy("run").agg(F.sum("value")).collect()
    assert [r[1] for r in dropped] == [1, 1]


def test_differences_ignore_keys_but_count_repeats(spark, lists, scratch):
    rows = [flight(2015), flight(2015), flight(2022, 2), flight(2022, 3, dest="CCC")]
    one = load(spark, lists, rows, f"{scratch}/one")
    same = load(spark, lists, rows, f"{scratch}/two", (2022, 2015))
    assert fact_differences(one, same).count() == 0
    facts = same.facts.filter("DateKey != 20220102").unionByName(same.facts.filter("DateKey = 20150101"))
    changed = SimpleNamespace(facts=facts.drop("SourceYear"), dim_airline=same.dim_airline, dim_airport=same.dim_airport)
    got = {(r.DateKey, r.dest_code, r.old_count, r.new_count) for r in fact_differences(changed, one).collect()}
    assert got == {(20150101, "BBB", 4, 2), (20220102, "BBB", 0, 1)}


def test_very_many_facts_are_compared_in_parts_of_bounded_size(spark, monkeypatch):
    parts = spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(reports, "FACTS_PER_TASK", 2)
    same = ("1 AS AirlineKey", "1 AS OriginAirportKey", "1 AS DestAirportKey", "1 AS Distance", "1 AS ArrivalDelay",
            "1 AS DepartureDelay", "false AS CancelledFlag", "'' AS DepartureTime", "'' AS CancelReason")
    airline, airport = spark.sql("SELECT 1 AS AirlineKey, 'XA' AS IATA_CODE"), spark.sql("SELECT 1 AS AirportKey, 'AAA' AS IATA_CODE")
    old, new = (SimpleNamespace(facts=spark.range(n, n + parts).selectExpr("id AS DateKey", *same), dim_airline=airline, dim_airport=airport) for n in (0, 1))
    found = fact_differences(old, new)
    assert found.rdd.getNumPartitions() == parts
    assert sorted((r.DateKey, r.old_count, r.new_count) for r in found.collect()) == [(0, 1, 0), (parts, 0, 1)]


def test_each_run_logs_its_counters(spark, lists, scratch):
    carriers, airports = lists
    flights = stage_flights(flight_rows(spark, [flight(2015), flight(2015, 2), flight(2022, 3, dest="CCC")]), *lists)
    unlisted = flights.filter("SourceYear = 2022").withColumns({"FLIGHT_ID": F.lit(2).cast("long"), "AIRLINE": F.lit("ZZ")})
    build_warehouse(spark, carriers, airports, flights.unionByName(unlisted), f"{scratch}/w", (2015, 2022, 2023))
    got = {(r.SourceYear, r.measure): r.value for r in Warehouse(spark, f"{scratch}/w").runs.collect()}
    assert got == {
        (2015, "new_dates"): 2, (2015, "new_airlines"): 1, (2015, "new_airports"): 2, (2015, "facts"): 2, (2015, "unresolved"): 0,
        (2022, "new_dates"): 1, (2022, "new_airlines"): 1, (2022, "new_airports"): 1, (2022, "facts"): 1, (2022, "unresolved"): 1,
        (None, "facts_total"): 3, (2023, "skipped"): 1,
    }
