"""Year order, damaged years, and the reports that compare months and source years, against plain pandas."""

import os
from itertools import pairwise

import pytest

from skymart.plans import jobs
from skymart.plans.extract import multi_year_extract
from skymart.plans.warehouse import Warehouse, build_warehouse


@pytest.fixture(scope="module")
def facts(spark, data_dir):
    """(folder, facts with names and codes) of the sample warehouse."""
    folder = os.path.join(data_dir, "sf0.01")
    wh = jobs.warehouse(spark, folder)
    df = wh.facts.toPandas().merge(wh.dim_airline.drop("SourceYear").toPandas(), on="AirlineKey").merge(wh.dim_date.drop("SourceYear").toPandas(), on="DateKey")
    code = wh.dim_airport.toPandas().set_index("AirportKey")["IATA_CODE"]
    return folder, df.assign(o=df["OriginAirportKey"].map(code), d=df["DestAirportKey"].map(code))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def mean(values):
    values = values.dropna()
    return int(values.sum() / len(values)) if len(values) else None


def test_ontime_share(spark, facts):
    folder, df = facts
    want = []
    for key, g in df[~df["CancelledFlag"]].groupby(["Airline", "Year", "Month"], dropna=False):
        k = int((g["ArrivalDelay"] < 15).sum())
        want.append((*[x if x == x else None for x in key], len(g), k, 100.0 * k / len(g)))
    assert rows(jobs.carrier_ontime_share(spark, folder)) == sorted(want, key=str)


def counts(g):
    """Flights, cancelled ones, their percentage, and both mean delays."""
    k = int(g["CancelledFlag"].sum())
    return len(g), k, 100.0 * k / len(g), mean(g["ArrivalDelay"]), mean(g["DepartureDelay"])


def test_scorecards_and_state_flows(spark, facts):
    folder, df = facts
    text = lambda key: [x if x == x else None for x in key]
    months = [(*text(key), *counts(g)) for key, g in df.groupby(["Airline", "Year", "Month"], dropna=False)]
    assert rows(jobs.airline_monthly_scorecard(spark, folder)) == sorted(months, key=str)
    routes = [(*key, *counts(g), int(g["Distance"].sum()) if g["Distance"].notna().any() else None) for key, g in df.groupby(["o", "d"])]
    assert rows(jobs.route_scorecard(spark, folder)) == sorted(routes, key=str)
    state = jobs.dim_airport(spark, folder).toPandas().set_index("IATA_CODE")["State"]
    df = df.assign(a=df["o"].map(state), b=df["d"].map(state))
    flows = [(*text(key), len(g), int(g["Distance"].sum()) if g["Distance"].notna().any() else None) for key, g in df.groupby(["a", "b"], dropna=False)]
    assert rows(jobs.state_pair_flows(spark, folder)) == sorted(flows, key=str)


def test_departure_banks(spark, facts):
    folder, df = facts
    df = df[~df["CancelledFlag"] & df["DepartureTime"].notna()]
    want = []
    for code, g in df.groupby("o"):
        loads = g["DepartureTime"].str[:2].astype(int).value_counts().to_dict()
        want += [(code, h, n, i) for i, (h, n) in enumerate(sorted(loads.items(), key=lambda x: (-x[1], x[0])), 1)]
    assert rows(jobs.airport_departure_bank_load(spark, folder)) == sorted(want, key=str)


def test_route_trend_and_changes(spark, facts):
    folder, df = facts
    flown = df[~df["CancelledFlag"]]
    routes = {k: g for k, g in df.groupby(["o", "d", "SourceYear"])}
    used = set(flown[["o", "d", "SourceYear"]].itertuples(index=False, name=None))
    trend = []
    for a, b in pairwise((2015, 2022, 2023)):
        for o, d, y in used:
            if y == b and (o, d, a) in used:
                old, new = mean(routes[o, d, a]["ArrivalDelay"]), mean(routes[o, d, b]["ArrivalDelay"])
                trend.append((o, d, b, a, old, new, None if None in (old, new) else new - old))
    assert rows(jobs.route_delay_trend(spark, folder)) == sorted(trend, key=str)
    sizes = flown.groupby(["IATA_CODE", "o", "d", "SourceYear"]).size().to_dict()
    changes = []
    for a, b in pairwise((2015, 2022, 2023)):
        for (c, o, d, y), n in sizes.items():
            if y in (a, b) and (c, o, d, a + b - y) not in sizes:
                changes.append((c, o, d, b, "started" if y == b else "ended", n))
    assert rows(jobs.airline_route_changes(spark, folder)) == sorted(changes, key=str)


def test_cube_and_like_for_like_delays(spark, facts):
    folder, df = facts
    df = df.assign(DestState=df["d"].map(jobs.dim_airport(spark, folder).toPandas().set_index("IATA_CODE")["State"]))
    cube = []
    for level, time in (("all", []), ("year", ["Year"]), ("month", ["Year", "Month"])):
        for by in ([], ["Airline"], ["DestState"], ["Airline", "DestState"]):
            for key, g in df.groupby([*time, *by], dropna=False) if time or by else [((), df)]:
                group = {c: v if v == v else None for c, v in zip([*time, *by], key)}
                delays = [int(x) for c in ("ArrivalDelay", "DepartureDelay") for x in (g[c].sum(), g[c].count())]
                cube.append((level, "Airline" in by, "DestState" in by, *[group.get(c) for c in ("Year", "Month", "Airline", "DestState")],
                             len(g), int(g["CancelledFlag"].sum()), *delays, int(g["Distance"].sum())))
    assert rows(jobs.flight_cube(spark, folder)) == sorted(cube, key=str)

    flown = df[~df["CancelledFlag"] & df["ArrivalDelay"].notna()]
    pairs = {}
    for _, market in flown.groupby(["o", "d", "Year", "Month"]):
        for code, own in market.groupby("IATA_CODE"):
            rivals = market[market["IATA_CODE"] != code]["ArrivalDelay"]
            if len(rivals):
                pairs.setdefault(code, []).extend((x, rivals.mean()) for x in own["ArrivalDelay"])
    got = {r.IATA_CODE: tuple(r)[1:] for r in jobs.carrier_like_for_like_delay(spark, folder).collect()}
    assert got.keys() == pairs.keys()
    for code, found in pairs.items():
        assert got[code] == pytest.approx((len(found), *[sum(side) / len(found) for side in zip(*found)]))


def test_tail_months(spark, facts):
    folder, _ = facts
    days = jobs.tail_daily_legs(spark, folder).toPandas()
    want = []
    for key, g in days.groupby(["TAIL_NUMBER", "YEAR", "MONTH"]):
        distance = g["total_distance"].dropna()
        want.append((*key, int(g["legs"].sum()), int(g["cancelled_legs"].sum()), int((g["legs"] > g["cancelled_legs"]).sum()), int(distance.sum()) if len(distance) else None))
    assert rows(jobs.tail_utilisation_monthly(spark, folder)) == sorted(want, key=str)


def test_years_load_in_the_given_order_and_a_damaged_one_stops_no_other(spark, scratch):
    names = {2015: "Old", 2022: "Middle", 2023: "New"}
    carriers = spark.createDataFrame([(y, "AA", n) for y, n in names.items()], "SourceYear int, IATA_CODE string, AIRLINE string")
    airports = spark.createDataFrame([(y, c, c, c, "TX") for y in names for c in ("AAA", "BBB")], "SourceYear int, IATA_CODE string, AIRPORT string, CITY string, STATE string")
    flights = spark.createDataFrame(
        [(y, 1, y, 1, 5, "AA", "N1", "AAA", "BBB", 10, 0, 0, False, "08:00:00", None) for y in names],
        "SourceYear int, FLIGHT_ID long, YEAR int, MONTH int, DAY int, AIRLINE string, TAIL_NUMBER string, ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, "
        "DISTANCE int, ARRIVAL_DELAY int, DEPARTURE_DELAY int, CANCELLED boolean, DEPARTURE_TIME string, CANCELLATION_REASON string",
    )
    path = scratch + "/flights"
    flights.write.partitionBy("SourceYear").parquet(path)
    stored = spark.read.schema(flights.schema).parquet(path)
    for part in os.listdir(path + "/SourceYear=2022"):
        if part.endswith(".parquet"):
            with open(f"{path}/SourceYear=2022/{part}", "wb") as f:
                f.write(b"damaged on purpose for this test")
            os.remove(f"{path}/SourceYear=2022/.{part}.crc")
    _, loaded, skipped = multi_year_extract(spark, path, (2015, 2019, 2022, 2023))
    assert (loaded, skipped) == ({2015: 1, 2023: 1}, [2019, 2022])
    summary = build_warehouse(spark, carriers, airports, stored, scratch + "/wh", (2023, 2022, 2015))
    wh = Warehouse(spark, scratch + "/wh")
    assert summary.skipped == [2022]
    assert [r.Airline for r in wh.dim_airline.collect()] == ["New"]
    assert [tuple(r) for r in wh.facts.select("FlightID", "SourceYear").orderBy("FlightID").collect()] == [(1, 2023), (2, 2015)]
