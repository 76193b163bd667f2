"""Edge cases of staging, loading and reports on small made-up inputs."""

import datetime as dt

from pyspark.sql import functions as F

from rawrows import DELIVERY, FLIGHT_HEADER, airport_lists, carrier_lists, flight_rows
from skymart.operators import reports
from skymart.operators.staging import stage_flights
from skymart.plans import jobs
from skymart.plans.staging import stage_sources
from skymart.plans.warehouse import Warehouse, build_warehouse

AIRPORTS = [("AAA", "Alpha", "A", "S1"), ("BBB", "Bravo", "B", "S2")]
CARRIERS = [("XA", "Alpha Air")]


def flight(year="2022", month="1", day="5", delay="1", cancelled="0", origin="AAA", dest="BBB", distance="100"):
    return (year, month, day, "XA", "N1", origin, dest, distance, delay, delay, "08:00:00", cancelled, "")


def load(spark, root, flights, years=(2022,), carriers=None, airports=None, mode="replace", runs=1):
    years_listed = sorted({int(f[0]) for f in flights if f[0] and f[0].isdigit()} or set(years))
    layout = stage_sources(
        spark,
        flight_rows(spark, flights, year_of=lambda r: int(r[0]) if r[0] and r[0].isdigit() else years[0]),
        carrier_lists(spark, carriers or {y: CARRIERS for y in years_listed}),
        airport_lists(spark, airports or {y: AIRPORTS for y in years_listed}),
        root + "/staging",
    )
    read = spark.read.parquet
    summary = None
    for _ in range(runs):
        summary = build_warehouse(spark, read(layout.carriers), read(layout.airports), read(layout.flights), root + "/wh", years=years, mode=mode)
    return layout, Warehouse(spark, root + "/wh"), summary


def test_threshold_is_strict(spark, scratch):
    flights = [flight(origin="AAA", dest="BBB")] * 50 + [flight(origin="BBB", dest="AAA")] * 51
    _, wh, _ = load(spark, scratch, flights)
    got = [(r.Origin, r.Destination) for r in reports.route_cancel_rate(wh).collect()]
    assert got == [("Bravo", "Alpha")]


def test_all_null_delays_sort_last(spark, scratch):
    flights = [flight(origin="AAA", dest="BBB", delay="")] * 51 + [flight(origin="BBB", dest="AAA", delay="-5")] * 51
    _, wh, _ = load(spark, scratch, flights)
    got = [(r.Origin, r.AvgArrivalDelay) for r in reports.route_avg_delay(wh).collect()]
    assert got == [("Bravo", -5), ("Alpha", None)]


def test_impossible_date_keeps_its_key_and_null_month_is_rejected(spark, scratch):
    flights = [flight(year="2023", month="2", day="30"), flight(year="2023", month="", day="3")]
    layout, wh, _ = load(spark, scratch, flights, years=(2023,))
    assert [r.DateKey for r in wh.dim_date.collect()] == [20230230]
    rejects = spark.read.parquet(layout.path("flight_rejects")).collect()
    assert [(r.reason, r.value) for r in rejects] == [("MONTH:missing", "")]


def test_code_listed_twice_fails_only_that_year(spark, scratch):
    carriers = {2022: [("XA", "Alpha Air"), ("XA", "Alpha Two")], 2023: CARRIERS}
    flights = [flight(year="2022"), flight(year="2023")]
    layout, wh, _ = load(spark, scratch, flights, years=(2022, 2023), carriers=carriers)
    assert [r.SourceYear for r in spark.read.parquet(layout.carriers).collect()] == [2023]
    repeated = spark.read.parquet(layout.path("repeated_codes")).collect()
    assert [(r.list, r.SourceYear, r.IATA_CODE, r.lines) for r in repeated] == [("carrier", 2022, "XA", 2)]
    assert [r.SourceYear for r in wh.facts.collect()] == [2023]


def test_replace_keeps_counts_and_append_doubles(spark, scratch):
    flights = [flight()] * 3
    _, wh, _ = load(spark, scratch + "/r", flights, runs=2, mode="replace")
    assert wh.facts.count() == 3
    _, wh, _ = load(spark, scratch + "/a", flights, runs=2, mode="append")
    assert wh.facts.count() == 6
    assert sorted(r.FlightID for r in wh.facts.collect()) == [1, 2, 3, 4, 5, 6]


def test_year_without_source_is_skipped(spark, scratch):
    _, wh, summary = load(spark, scratch, [flight()], years=(2022, 2019))
    assert summary.skipped == [2019]
    assert wh.facts.count() == 1


def test_excluded_range_and_row_cap(spark, scratch):
    flights = [flight(day=str(d)) for d in range(1, 8)]
    raw = flight_rows(spark, flights)
    carriers = spark.createDataFrame([(2022, "XA", "Alpha Air")], "SourceYear int, IATA_CODE string, AIRLINE string")
    airports = spark.createDataFrame([(2022, c, n, ci, s) for c, n, ci, s in AIRPORTS], "SourceYear int, IATA_CODE string, AIRPORT string, CITY string, STATE string")
    path = "flights/2022/01/flights_2022_01_000.csv"
    staged = stage_flights(raw, carriers, airports, head=5, exclude=(path, 1, 3))
    got = sorted((r.line_no, r.FLIGHT_ID) for r in staged.collect())
    assert got == [(0, 1), (3, 2), (4, 3)]


def test_reordered_and_extra_columns(spark):
    flights = [flight(), flight(day="6")]
    raw = flight_rows(spark, flights).withColumn("DIVERTED", F.lit("0"))
    shuffled = raw.select(*reversed(raw.columns))
    carriers = spark.createDataFrame([(2022, "XA", "Alpha Air")], "SourceYear int, IATA_CODE string, AIRLINE string")
    airports = spark.createDataFrame([(2022, c, n, ci, s) for c, n, ci, s in AIRPORTS], "SourceYear int, IATA_CODE string, AIRPORT string, CITY string, STATE string")
    a = sorted(tuple(r) for r in stage_flights(raw, carriers, airports).drop("src_file", "line_no").collect())
    b = sorted(tuple(r) for r in stage_flights(shuffled, carriers, airports).drop("src_file", "line_no").collect())
    assert a == b and len(a) == 2


def test_latest_delivery_wins_and_repeats_count_once(spark):
    schema = DELIVERY + ", " + ", ".join(f"{c} string" for c in FLIGHT_HEADER)
    path = "flights/2022/01/flights_2022_01_000.csv"
    first, later = dt.datetime(2022, 2, 1), dt.datetime(2022, 3, 1)
    rows = [
        (path, 0, 2022, first, *flight(delay="1")),
        (path, 1, 2022, first, *flight(delay="2")),
        (path, 0, 2022, later, *flight(delay="9")),
        (path, 0, 2022, later, *flight(delay="9")),
    ]
    raw = spark.createDataFrame(rows, schema)
    carriers = spark.createDataFrame([(2022, "XA", "Alpha Air")], "SourceYear int, IATA_CODE string, AIRLINE string")
    airports = spark.createDataFrame([(2022, c, n, ci, s) for c, n, ci, s in AIRPORTS], "SourceYear int, IATA_CODE string, AIRPORT string, CITY string, STATE string")
    got = [(r.line_no, r.ARRIVAL_DELAY) for r in stage_flights(raw, carriers, airports).collect()]
    assert got == [(0, 9)]


def test_distance_sum_is_exact_beyond_32_bits(spark, scratch):
    flights = [flight(distance="2000000000")] * 3
    _, wh, _ = load(spark, scratch, flights)
    assert [r.TotalDistance for r in reports.route_total_distance(wh).collect()] == [6_000_000_000]


def test_numbers_end_with_their_text(spark, scratch):
    layout, _, _ = load(spark, scratch, [flight(day="3\n"), flight()])
    rejects = spark.read.parquet(layout.path("flight_rejects")).collect()
    assert [(r.reason, r.value) for r in rejects] == [("DAY:malformed", "3\n")]


def test_staging_year_by_year_equals_staging_all(spark, scratch):
    """Years staged one by one share a store; a year staged again without flights or lists is empty."""
    def stage(root, years, flights=True):
        lines = flight_rows(spark, [flight(year=str(y)) for y in years] if flights else [flight(year=str(y), origin="??") for y in years])
        return stage_sources(spark, lines, carrier_lists(spark, {y: CARRIERS for y in years}), airport_lists(spark, {y: AIRPORTS for y in years}), root)

    def content(layout):
        names = ("carriers", "airports", "flights", "quarantine", "file_counts")
        return {n: sorted(map(str, spark.read.parquet(layout.path(n)).collect())) for n in names}

    both = stage(scratch + "/both", [2015, 2022])
    stage(scratch + "/single", [2015])
    single = stage(scratch + "/single", [2022])
    assert content(single) == content(both)
    read = spark.read.parquet
    build_warehouse(spark, read(single.carriers), read(single.airports), read(single.flights), scratch + "/wh", years=(2015, 2022))
    stage(scratch + "/single", [2022], flights=False)
    assert [r.SourceYear for r in read(single.flights).collect()] == [2015]
    summary = build_warehouse(spark, read(single.carriers), read(single.airports), read(single.flights), scratch + "/wh", years=(2015, 2022))
    assert summary.facts_total == 1


def test_changed_inputs_are_seen_in_the_same_session(spark, scratch):
    tables = {"carrier_lists": carrier_lists(spark, {2022: CARRIERS}), "airport_lists": airport_lists(spark, {2022: AIRPORTS})}
    for name, df in tables.items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    for distance in ("100", "200"):
        flight_rows(spark, [flight(distance=distance)]).write.mode("overwrite").parquet(f"{scratch}/flight_rows.parquet")
        assert [r.DISTANCE for r in jobs.stage_flight_files(spark, scratch).collect()] == [int(distance)]
