"""Warehouse job: staged years into the stored star schema, incrementally.

For each source year, in the given order:

1. find the dates, carriers and airports not loaded yet and append them to
   their dimensions with keys after the current maxima (existing keys never
   change);
2. re-read the dimensions, so that a lazy plan cannot renumber them;
3. resolve the year's facts to surrogate keys with broadcast lookups, count
   and skip facts whose keys do not resolve;
4. number the facts after the highest retained ``FlightID`` and write them
   into the year's ``SourceYear`` partition, replacing it (``replace``) or
   adding to it (``append``).

A year with no staged source, or an unreadable one, is skipped and named in the summary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.operators.numbering import id_bucket, number_rows
from skymart.operators.warehouse import date_members, fact_rows, new_members, resolve_keys
from skymart.schemas import FACT_COLUMNS, SOURCE_YEARS, WAREHOUSE_TABLES
from skymart.storage import empty_years, rows_or_none, table_exists, write_years


LOAD_RUNS = "run int, SourceYear int, measure string, value bigint"


@dataclass
class Warehouse:
    """The four stored warehouse tables under ``root``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(WAREHOUSE_TABLES[name]).parquet(self.path(name))

    @property
    def facts(self) -> DataFrame:
        return self.table("fact_flight")

    @property
    def dim_date(self) -> DataFrame:
        return self.table("dim_date")

    @property
    def dim_airline(self) -> DataFrame:
        return self.table("dim_airline")

    @property
    def dim_airport(self) -> DataFrame:
        return self.table("dim_airport")


    @property
    def runs(self) -> DataFrame:
        """Counters of every run that loaded this warehouse, numbered from 1."""
        path = self.path("load_runs")
        if not table_exists(self.spark, path, LOAD_RUNS):
            return self.spark.createDataFrame([], LOAD_RUNS)
        return self.spark.read.schema(LOAD_RUNS).parquet(path)


@dataclass
class LoadSummary:
    """Counters of one warehouse run."""

    years: dict[int, dict[str, int]] = field(default_factory=dict)
    skipped: list[int] = field(default_factory=list)
    facts_total: int = 0

    def to_rows(self) -> list[tuple]:
        rows = [(y, m, v) for y, counters in self.years.items() for m, v in counters.items()]
        rows.append((None, "facts_total", self.facts_total))
        return rows


def _write_empty(spark: SparkSession, wh: Warehouse, name: str) -> None:
    empty = spark.createDataFrame([], WAREHOUSE_TABLES[name])
    w = empty.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if name == "fact_flight":
        w = w.partitionBy("SourceYear")
    w.parquet(wh.path(name))


def ensure_tables(spark: SparkSession, wh: Warehouse) -> None:
    """Create any of the four tables that is missing, empty, with its schema."""
    for name in WAREHOUSE_TABLES:
        if not table_exists(spark, wh.path(name), WAREHOUSE_TABLES[name]):
            _write_empty(spark, wh, name)


def discard_tables(spark: SparkSession, wh: Warehouse) -> None:
    """Empty all four tables and recreate them with their schemas (a full refresh)."""
    for name in WAREHOUSE_TABLES:
        _write_empty(spark, wh, name)


def _max(df: DataFrame, col: str) -> int:
    return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("bigint")).first()[0]


def _append_members(wh: Warehouse, name: str, new: DataFrame, key: str | None, years: Sequence[int]) -> dict[int, int]:
    """Append new members to dimension ``name``; their ``SourceYear`` holds the first year's place in ``years``.

    Keys continue after the current maximum, ordered by that place and then
    code, which is the numbering a year-by-year load would give.  Returns the
    number of new members per year.
    """
    new = new.cache()
    try:
        per_year = {years[r[0] - 1]: r[1] for r in new.groupBy("SourceYear").count().collect()}
        if per_year:
            rows = new
            if key is not None:
                start = _max(wh.table(name), key) + 1
                rows = number_rows(new, key, bucket="SourceYear", order=["IATA_CODE"], start=start)
                rows = rows.withColumn(key, F.col(key).cast("int"))
            cols = [f.name for f in WAREHOUSE_TABLES[name].fields]
            rows = rows.withColumn("SourceYear", F.element_at(F.array(*map(F.lit, years)), F.col("SourceYear")))
            rows.select(*cols).write.mode("append").parquet(wh.path(name))
    finally:
        new.unpersist()
    return per_year


def _first_listing(staged: DataFrame, attrs: dict[str, str]) -> DataFrame:
    """Per code, the attributes of its listing with the least ``SourceYear``, and that value."""
    first = staged.groupBy("IATA_CODE").agg(
        F.min(F.struct("SourceYear", *[F.col(c).alias(a) for c, a in attrs.items()])).alias("_f")
    )
    return first.select("IATA_CODE", "_f.*")


def years_with_source(staged_carriers: DataFrame, staged_airports: DataFrame, staged_flights: DataFrame, years) -> set[int]:
    """The requested years whose staged lists and flights can all be read and hold any row.

    Each year is read on its own and in full, so that a damaged year is passed
    over without stopping the others or leaving a part of itself behind.
    """
    tables = (staged_carriers, staged_airports, staged_flights)
    counts = {y: [rows_or_none(partial(t.filter, F.col("SourceYear") == y)) for t in tables] for y in years}
    return {y for y, found in counts.items() if None not in found and any(found)}


def load_years(
    spark: SparkSession,
    wh: Warehouse,
    staged_carriers: DataFrame,
    staged_airports: DataFrame,
    staged_flights: DataFrame,
    years: Sequence[int],
    mode: str = "replace",
) -> dict[int, dict[str, int]]:
    """Load staged ``years`` in one pass; returns counters per year.

    A member listed in several of the years belongs to the one that comes first
    in ``years``; members already in a dimension are never changed.  Keys and
    flight ids are numbered in the order of ``years`` too.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    years = list(years)
    in_years = F.col("SourceYear").isin(*years)
    place = F.array_position(F.array(*map(F.lit, years)), F.col("SourceYear")).cast("int")
    flights = staged_flights.filter(in_years)
    carriers = staged_carriers.filter(in_years).withColumn("SourceYear", place)
    airports = staged_airports.filter(in_years).withColumn("SourceYear", place)

    dates = date_members(flights.withColumn("_place", place).drop("SourceYear"), first_year="_place")
    new_dates = _append_members(wh, "dim_date", new_members(dates, wh.dim_date, "DateKey"), None, years)
    airlines = _first_listing(carriers, {"AIRLINE": "Airline"})
    new_airlines = _append_members(wh, "dim_airline", new_members(airlines, wh.dim_airline, "IATA_CODE"), "AirlineKey", years)
    ports = _first_listing(airports, {"AIRPORT": "Airport", "CITY": "City", "STATE": "State"})
    new_airports = _append_members(wh, "dim_airport", new_members(ports, wh.dim_airport, "IATA_CODE"), "AirportKey", years)

    # The stored dimensions are small files: Spark's planner broadcasts them
    # from their size statistics, and sort-merges beyond its threshold.
    facts = resolve_keys(fact_rows(flights), wh.dim_date, wh.dim_airline, wh.dim_airport)
    sizes = facts.groupBy("SourceYear").agg(
        F.count("*").alias("staged"), F.count_if("resolved").alias("facts"), F.min("FLIGHT_ID").alias("first"), F.max("FLIGHT_ID").alias("last")
    )
    sizes = {r["SourceYear"]: r for r in sizes.collect()}
    existing = wh.facts
    if mode == "replace":
        existing = existing.filter(~in_years)
    out = number_facts(facts.filter("resolved"), years, sizes, _max(existing, "FlightID") + 1).select(*FACT_COLUMNS)
    loaded = [y for y in years if y in sizes and sizes[y]["facts"]]
    write_years(out, wh.path("fact_flight"), loaded, "overwrite" if mode == "replace" else "append")
    if mode == "replace":
        empty_years(wh.facts, wh.path("fact_flight"), [y for y in years if y not in loaded])
    return {
        y: {
            "new_dates": new_dates.get(y, 0),
            "new_airlines": new_airlines.get(y, 0),
            "new_airports": new_airports.get(y, 0),
            "facts": sizes[y]["facts"] if y in sizes else 0,
            "unresolved": sizes[y]["staged"] - sizes[y]["facts"] if y in sizes else 0,
        }
        for y in years
    }


def number_facts(facts: DataFrame, years: Sequence[int], sizes: Mapping[int, Mapping[str, int]], start: int) -> DataFrame:
    """Add ``FlightID`` from ``start`` in the order of ``years`` and then ``FLIGHT_ID``.

    ``sizes`` holds the number of ``facts`` per year, and the ``first`` and
    ``last`` FLIGHT_ID among its staged flights.  Staging numbers a year's
    flights without gaps, so as long as all of them became facts, the id is
    theirs plus the number of facts before the year, without a shuffle.
    """
    years = [y for y in years if y in sizes]
    if all((sizes[y]["first"], sizes[y]["last"]) == (1, sizes[y]["facts"]) for y in years):
        before, offset = start - 1, F.lit(None)
        for year in years:
            offset = F.when(F.col("SourceYear") == year, F.lit(before)).otherwise(offset)
            before += sizes[year]["facts"]
        return facts.withColumn("FlightID", (F.col("FLIGHT_ID") + offset).cast("long"))
    # Buckets follow the order of years, then FLIGHT_ID, and hold at most 2^20 facts each.
    place = F.array_position(F.array(*map(F.lit, years)), F.col("SourceYear"))
    bucket = place.cast("bigint") * F.lit(1 << 40) + id_bucket("FLIGHT_ID")
    return number_rows(facts.withColumn("_bucket", bucket), "FlightID", bucket="_bucket", order=["FLIGHT_ID"], start=start)


def build_warehouse(
    spark: SparkSession,
    staged_carriers: DataFrame,
    staged_airports: DataFrame,
    staged_flights: DataFrame,
    target: str,
    years: Sequence[int] = SOURCE_YEARS,
    mode: str = "replace",
    drop_target: bool = False,
) -> LoadSummary:
    """Load staged ``years`` in order into the warehouse at ``target``.

    ``drop_target`` discards the four tables' contents first (a full
    refresh).  ``mode="replace"`` overwrites a reloaded year's facts;
    ``mode="append"`` adds them again with no duplicate check.
    """
    wh = Warehouse(spark, target)
    if drop_target:
        discard_tables(spark, wh)
    ensure_tables(spark, wh)
    summary = LoadSummary()
    present = years_with_source(staged_carriers, staged_airports, staged_flights, years)
    summary.skipped = [y for y in years if y not in present]
    loadable = [y for y in years if y in present]
    if loadable:
        summary.years = load_years(
            spark, wh, staged_carriers, staged_airports, staged_flights, loadable, mode
        )
    summary.facts_total = wh.facts.count()
    log_run(wh, summary)
    return summary


def log_run(wh: Warehouse, summary: LoadSummary) -> None:
    """Append the counters and skipped years of a run to the warehouse's table ``load_runs``."""
    rows = summary.to_rows() + [(y, "skipped", 1) for y in summary.skipped]
    run = wh.runs.agg(F.coalesce(F.max("run"), F.lit(0))).first()[0] + 1
    wh.spark.createDataFrame([(run, *r) for r in rows], LOAD_RUNS).coalesce(1).write.mode("append").parquet(wh.path("load_runs"))
