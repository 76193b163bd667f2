"""Monthly airline figures of a stored warehouse, kept up to date when files are delivered again.

The totals behind the figures are stored per source year, and those of several
years add up.  After a redelivery only the source years with a redelivered file
are staged, loaded and totalled again; the other years are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.values import truncated_mean
from skymart.plans.staging import stage_sources
from skymart.plans.warehouse import Warehouse, build_warehouse
from skymart.sources.raw import first_deliveries, redelivered_years
from skymart.storage import replace_years

TOTALS = ("flights", "cancelled", "delay", "delayed")


def monthly_totals(wh: Warehouse, years: list[int]) -> DataFrame:
    """Per source year, airline code and flight month: flights, cancelled ones, and sum and number of arrival delays."""
    keyed = wh.facts.filter(F.col("SourceYear").isin(*years)).groupBy("SourceYear", "AirlineKey", "DateKey").agg(
        F.count("*").alias("flights"), F.count_if("CancelledFlag").alias("cancelled"),
        F.sum("ArrivalDelay").alias("delay"), F.count("ArrivalDelay").alias("delayed"),
    )
    named = keyed.join(wh.dim_airline.select("AirlineKey", "IATA_CODE"), "AirlineKey").join(wh.dim_date.select("DateKey", "Year", "Month"), "DateKey")
    return named.groupBy("SourceYear", "IATA_CODE", "Year", "Month").agg(*[F.sum(c).alias(c) for c in TOTALS])


def figures(totals: DataFrame, state: str) -> DataFrame:
    """Per airline code and month the figures of all source years, with names ending in ``state``."""
    summed = totals.groupBy("IATA_CODE", "Year", "Month").agg(*[F.sum(c).alias(c) for c in TOTALS])
    mean = truncated_mean("delay", "delayed").alias(f"avg_arrival_delay_{state}")
    return summed.select("IATA_CODE", "Year", "Month", F.col("flights").alias(f"flights_{state}"), F.col("cancelled").alias(f"cancelled_{state}"), mean)


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Airline months of two states of the totals in which a figure differs; a missing month has no flights."""
    both = figures(before, "before").join(figures(after, "after"), ["IATA_CODE", "Year", "Month"], "full")
    both = both.fillna(0, [f"{c}_{s}" for c in ("flights", "cancelled") for s in ("before", "after")])
    pairs = [(f"{c}_before", f"{c}_after") for c in ("flights", "cancelled", "avg_arrival_delay")]
    same = F.lit(True)
    for old, new in pairs:
        same &= F.col(old).eqNullSafe(F.col(new))
    return both.filter(~same).select("IATA_CODE", "Year", "Month", *[c for pair in pairs for c in pair])


def restate(spark: SparkSession, flight_raw: DataFrame, carrier_raw: DataFrame, airport_raw: DataFrame, target: str, years: list[int]) -> DataFrame:
    """Load the first delivery of every flight file into ``target``, then the later ones; returns the changed figures."""
    wh, tables = Warehouse(spark, f"{target}/warehouse"), [f"{target}/totals_before", f"{target}/totals"]

    def load(lines: DataFrame, chosen: list[int], outputs: list[str]) -> None:
        own = [df.filter(F.col("source_year").isin(*chosen)) for df in (lines, carrier_raw, airport_raw)]
        layout = stage_sources(spark, *own, f"{target}/staging")
        build_warehouse(spark, *[spark.read.parquet(layout.path(t)) for t in ("carriers", "airports", "flights")], wh.root, chosen)
        for path in outputs:
            replace_years(monthly_totals(wh, chosen), path, chosen)

    load(first_deliveries(flight_raw), years, tables)
    again = [y for y in years if y in redelivered_years(flight_raw)]
    if again:
        load(flight_raw, again, tables[1:])
    return changed_figures(*map(spark.read.parquet, tables))
