"""Jobs without reference SQL, checked against a brute-force pandas version.

Exact jobs must match row for row.  Sketch-based jobs (HyperLogLog++ and
quantile sketches) must keep exact counts exact and stay within their stated
error of the exact distinct counts and quantiles.
"""

import math
import os
from collections import Counter

import pandas as pd
import pytest

from skymart.plans import jobs
from skymart.schemas import AIRPORT_LIMITS, CARRIER_LIMITS, FLIGHT_FIELDS, FLIGHT_LIMITS, MISSING_TOKENS

DELIVERY = ["src_file", "line_no", "source_year", "received_at"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def raw(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def current(df):
    """Latest delivery of each file, each line once."""
    latest = df.groupby("src_file")["received_at"].transform("max")
    return df[df["received_at"] == latest].drop_duplicates()


def present(v):
    return v is not None and not (isinstance(v, float) and math.isnan(v)) and v not in MISSING_TOKENS


def test_redelivered_files(spark, folder):
    df = raw(folder, "flight_rows")
    fields = [c for c in df.columns if c not in DELIVERY]
    want = set()
    for f, g in df.groupby("src_file"):
        times = sorted(g["received_at"].unique())
        if len(times) < 2:
            continue
        first = g[g["received_at"] == times[0]].drop_duplicates("line_no").set_index("line_no")[fields]
        last = g[g["received_at"] == times[-1]].drop_duplicates("line_no").set_index("line_no")[fields]
        both = first.index.intersection(last.index)
        # NULL equals NULL here, which pandas' != does not give for None.
        a = first.loc[both].astype(object).where(first.loc[both].notna(), "\0null")
        b = last.loc[both].astype(object).where(last.loc[both].notna(), "\0null")
        changed = int((a != b).any(axis=1).sum())
        want.add((
            f, len(times), pd.Timestamp(times[0]), pd.Timestamp(times[-1]), len(first), len(last),
            changed, len(last.index.difference(first.index)), len(first.index.difference(last.index)),
        ))
    got = {
        (r[0], r[1], pd.Timestamp(r[2]), pd.Timestamp(r[3]), *r[4:])
        for r in jobs.redelivered_files(spark, folder).collect()
    }
    assert got == want


def test_string_length_violations(spark, folder):
    want = set()
    for tbl, limits in (
        ("flight_rows", FLIGHT_LIMITS),
        ("carrier_lists", CARRIER_LIMITS),
        ("airport_lists", AIRPORT_LIMITS),
    ):
        lines = current(raw(folder, tbl))
        for col, n in limits.items():
            for f, line, v in zip(lines["src_file"], lines["line_no"], lines[col]):
                if present(v) and len(v) > n:
                    want.add((tbl, f, int(line), col, len(v)))
    got = {tuple(r) for r in jobs.string_length_violations(spark, folder).collect()}
    assert got == want


def test_flight_csv_ingest(spark, folder):
    df = raw(folder, "flight_rows")
    want = Counter(
        (r.src_file, int(r.line_no), *[v if present(v) else None for v in (getattr(r, c) for c in FLIGHT_FIELDS)])
        for r in df.itertuples()
    )
    out = jobs.flight_csv_ingest(spark, folder)
    got = Counter(tuple(r) for r in out.select("src_file", "line_no", *FLIGHT_FIELDS).collect())
    assert got == want


@pytest.fixture(scope="module")
def star(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    facts = jobs.build_warehouse(spark, folder).toPandas()
    airports = jobs.dim_airport(spark, folder).toPandas()[["AirportKey", "IATA_CODE"]]
    facts = facts.merge(airports.rename(columns={"AirportKey": "OriginAirportKey", "IATA_CODE": "origin_code"}))
    facts = facts.merge(airports.rename(columns={"AirportKey": "DestAirportKey", "IATA_CODE": "dest_code"}))
    return folder, facts


def test_route_delay_quantiles_within_sketch_error(spark, star):
    folder, facts = star
    delays = facts[facts["ArrivalDelay"].notna()]
    groups = {k: sorted(g["ArrivalDelay"].astype(int)) for k, g in delays.groupby(["origin_code", "dest_code"])}
    got = {(r.origin_code, r.dest_code): r for r in jobs.route_delay_quantiles_approx(spark, folder).collect()}
    assert set(got) == {k for k, v in groups.items() if len(v) >= 20}
    for key, row in got.items():
        vals = groups[key]
        n = len(vals)
        assert row.n == n
        for q, p in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            # The sketch's rank error is at most n / 10000; allow one rank either side.
            lo = vals[max(0, math.ceil(q * n) - 2)]
            hi = vals[min(n - 1, math.ceil(q * n))]
            assert lo <= p <= hi, (key, q, p, lo, hi)


def within(approx, exact, rsd=0.01):
    return abs(approx - exact) <= max(2, 4 * rsd * exact)


def test_distinct_tails_close_to_exact(spark, star):
    folder, _ = star
    staged = jobs.stage_flight_files(spark, folder).toPandas()
    staged = staged[staged["TAIL_NUMBER"].notna()]
    exact = staged.groupby(["AIRLINE", "YEAR", "MONTH"]).agg(flights=("TAIL_NUMBER", "size"), tails=("TAIL_NUMBER", "nunique"))
    got = {(r.AIRLINE, r.YEAR, r.MONTH): r for r in jobs.distinct_tails_approx(spark, folder).collect()}
    assert set(got) == set(exact.index)
    for key, row in got.items():
        assert row.flights == exact.loc[key, "flights"]
        assert within(row.tails, exact.loc[key, "tails"]), (key, row.tails, exact.loc[key, "tails"])


def test_route_count_distinct_close_to_exact(spark, star):
    folder, facts = star
    dates = jobs.dim_date(spark, folder).toPandas()[["DateKey", "Year"]]
    airlines = jobs.dim_airline(spark, folder).toPandas()[["AirlineKey", "IATA_CODE"]]
    f = facts.merge(dates).merge(airlines)
    f["route"] = f["origin_code"] + ">" + f["dest_code"]
    exact = f.groupby(["IATA_CODE", "Year"]).agg(flights=("route", "size"), routes=("route", "nunique"))
    got = {(r.IATA_CODE, r.Year): r for r in jobs.route_count_distinct_approx(spark, folder).collect()}
    assert set(got) == set(exact.index)
    for key, row in got.items():
        assert row.flights == exact.loc[key, "flights"]
        assert within(row.routes, exact.loc[key, "routes"]), (key, row.routes, exact.loc[key, "routes"])


def test_rotation_of_a_hot_tail(spark):
    from skymart.operators.aircraft import late_aircraft_knock_on, tail_rotation_breaks

    # Made-up legs: one placeholder tail flies 300 legs on one day, several
    # sharing a departure minute or second, some with NULL airport codes.
    import random

    rnd = random.Random(7)
    codes = ["AAA", "BBB", "CCC", None]
    rows = []
    for i in range(300):
        t = f"{rnd.randrange(24):02d}:{rnd.randrange(3):02d}:{rnd.randrange(2):02d}"
        rows.append(("ZZ999", 2022, 5, 17, t, rnd.choice([2015, 2022]), i + 1, rnd.choice(codes), rnd.choice(codes), False, rnd.choice("XY"), rnd.choice([None, 14, 15, 40]), rnd.choice([None, 14, 15, 40])))
    rows.append(("ZZ999", 2022, 5, 17, "23:59:59", 2022, 1000, "AAA", "BBB", True, "X", 20, 20))
    rows.append(("ZZ111", 2022, 5, 17, "08:00:00", 2022, 1001, "AAA", "BBB", False, "X", 20, 20))
    staged = spark.createDataFrame(
        rows,
        "TAIL_NUMBER string, YEAR int, MONTH int, DAY int, DEPARTURE_TIME string, SourceYear int, "
        "FLIGHT_ID long, ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, CANCELLED boolean, "
        "AIRLINE string, ARRIVAL_DELAY int, DEPARTURE_DELAY int",
    )
    flown = sorted((r for r in rows if not r[9]), key=lambda r: (r[0], r[4], r[5], r[6]))
    want, turns = set(), {"X": [], "Y": []}
    for tail in {r[0] for r in flown}:
        legs = [r for r in flown if r[0] == tail]
        for n in range(1, len(legs)):
            prev, origin = legs[n - 1][8], legs[n][7]
            if prev is None or origin is None or prev != origin:
                want.add((tail, 2022, 5, 17, n + 1, prev, origin))
            elif None not in (legs[n - 1][11], legs[n][12]):
                turns[legs[n][10]].append((legs[n - 1][11] >= 15, legs[n][12] >= 15))
    assert {tuple(r) for r in tail_rotation_breaks(staged).collect()} == want
    shares = set()
    for airline, found in turns.items():
        late, both = sum(a for a, _ in found), sum(a and b for a, b in found)
        shares.add((airline, 2022, 5, len(found), late, both, 100.0 * both / late))
    assert {tuple(r) for r in late_aircraft_knock_on(staged).collect()} == shares


def test_load_summary_line_counts(spark, folder):
    from pyspark.sql import functions as F

    from skymart.operators.staging import classified_lines

    layout = jobs.staging(spark, folder)
    lines = classified_lines(
        jobs.raw_tables(spark, folder)[0], spark.read.parquet(layout.carriers), spark.read.parquet(layout.airports)
    ).toPandas()
    measures = ("lines", "rejected", "orphaned", "staged", "bad_times")
    want = set()
    for year, g in lines.groupby("SourceYear"):
        staged = g["status"] == "staged"
        values = (len(g), int((g["status"] == "rejected").sum()), int((g["status"] == "orphaned").sum()),
                  int(staged.sum()), int((staged & g["t_DEPARTURE_TIME"].isna()).sum()))
        want |= {(int(year), m, v) for m, v in zip(measures, values)}
    got = {tuple(r) for r in jobs.load_summary(spark, folder).filter(F.col("measure").isin(*measures)).collect()}
    assert got == want


def test_network_jobs_on_sample(spark, star):
    from collections import deque

    from skymart.operators import graph

    folder, facts = star
    wh = jobs.warehouse(spark, folder)
    edges = [(r.src, r.dst) for r in graph.route_edges(wh).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    want = {(v, min(m), len(m)) for m in members.values() for v in m}
    got = {tuple(r) for r in jobs.route_network_components(spark, folder).collect()}
    assert got == want

    flown = facts[~facts["CancelledFlag"].astype(bool)]
    links = {}
    for a, b in set(zip(flown["origin_code"], flown["dest_code"])):
        links.setdefault(a, set()).add(b)
    counts = facts["origin_code"].value_counts()
    source = min(c for c, n in counts.items() if n == counts.max())
    hops = {source: 0}
    queue = deque([source])
    while queue:
        v = queue.popleft()
        for w in links.get(v, ()):
            if w not in hops:
                hops[w] = hops[v] + 1
                queue.append(w)
    used = set(facts["origin_code"]) | set(facts["dest_code"])
    want_hops = {(v, hops.get(v)) for v in used}
    got_hops = {tuple(r) for r in jobs.airport_hop_distance(spark, folder).collect()}
    assert got_hops == want_hops
