"""Star-schema transforms: dimension members, surrogate keys, fact rows and key lookups.

Dimensions are insert-only: a business key already loaded is never updated,
so the first source year to supply a code keeps its name.  New members are
numbered after the existing maximum key, in load order and then code order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions.values import date_key, warehouse_time


def date_members(staged: DataFrame, first_year: str | None = None) -> DataFrame:
    """One row per observed flight date: DateKey, Year, Month, Day (no calendar check).

    With ``first_year``, also ``SourceYear``: the earliest value of that
    column among the date's flights.
    """
    keyed = staged.select(
        date_key("YEAR", "MONTH", "DAY").alias("DateKey"),
        F.col("YEAR").alias("Year"),
        F.col("MONTH").alias("Month"),
        F.col("DAY").alias("Day"),
        *([F.col(first_year).alias("SourceYear")] if first_year else []),
    ).filter(F.col("DateKey").isNotNull())
    if first_year is None:
        return keyed.dropDuplicates(["DateKey"])
    return keyed.groupBy("DateKey", "Year", "Month", "Day").agg(F.min("SourceYear").alias("SourceYear"))


def new_members(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Incoming members whose business key is not loaded yet (an anti-join)."""
    return incoming.join(existing.select(key), key, "left_anti")


def fact_rows(staged: DataFrame) -> DataFrame:
    """Fact shape of staged flights, still carrying codes for the key lookups."""
    return staged.select(
        "SourceYear",
        "FLIGHT_ID",
        date_key("YEAR", "MONTH", "DAY").alias("DateKey"),
        F.col("AIRLINE").alias("_airline"),
        F.col("ORIGIN_AIRPORT").alias("_origin"),
        F.col("DESTINATION_AIRPORT").alias("_dest"),
        F.col("DISTANCE").alias("Distance"),
        F.col("ARRIVAL_DELAY").alias("ArrivalDelay"),
        F.col("DEPARTURE_DELAY").alias("DepartureDelay"),
        F.coalesce(F.col("CANCELLED"), F.lit(False)).alias("CancelledFlag"),
        warehouse_time("DEPARTURE_TIME").alias("DepartureTime"),
        F.col("CANCELLATION_REASON").alias("CancelReason"),
    )


def resolve_keys(facts: DataFrame, dim_date: DataFrame, dim_airline: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Swap codes for surrogate keys and check the date key; adds ``resolved``.

    The dimensions are small stored tables, so these are broadcast hash
    joins and the facts are not shuffled here.
    """
    airline = dim_airline.select(F.col("IATA_CODE").alias("_airline"), "AirlineKey")
    origin = dim_airport.select(F.col("IATA_CODE").alias("_origin"), F.col("AirportKey").alias("OriginAirportKey"))
    dest = dim_airport.select(F.col("IATA_CODE").alias("_dest"), F.col("AirportKey").alias("DestAirportKey"))
    dates = dim_date.select("DateKey", F.lit(True).alias("_date_ok"))
    out = (
        facts.join(airline, "_airline", "left")
        .join(origin, "_origin", "left")
        .join(dest, "_dest", "left")
        .join(dates, "DateKey", "left")
    )
    ok = (
        F.col("AirlineKey").isNotNull()
        & F.col("OriginAirportKey").isNotNull()
        & F.col("DestAirportKey").isNotNull()
        & F.col("_date_ok").isNotNull()
    )
    return out.withColumn("resolved", ok).drop("_date_ok", "_airline", "_origin", "_dest")
