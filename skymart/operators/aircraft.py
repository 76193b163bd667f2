"""Aircraft use: daily legs per tail number and breaks in a day's rotation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions.values import percent


def tail_daily_legs(staged: DataFrame) -> DataFrame:
    """Per tail number and flight date: legs, cancelled legs, distinct carriers, total distance."""
    return (
        staged.filter(F.col("TAIL_NUMBER").isNotNull())
        .groupBy("TAIL_NUMBER", "YEAR", "MONTH", "DAY")
        .agg(
            F.count("*").alias("legs"),
            F.count_if(F.col("CANCELLED")).alias("cancelled_legs"),
            F.count_distinct("AIRLINE").cast("int").alias("carriers"),
            F.sum("DISTANCE").cast("bigint").alias("total_distance"),
        )
    )


def tail_utilisation_monthly(staged: DataFrame) -> DataFrame:
    """Per tail number and flight month: legs, cancelled legs, days with a flown leg, total distance."""
    return tail_daily_legs(staged).groupBy("TAIL_NUMBER", "YEAR", "MONTH").agg(
        F.sum("legs").alias("legs"),
        F.sum("cancelled_legs").alias("cancelled_legs"),
        F.count_if(F.col("legs") > F.col("cancelled_legs")).cast("int").alias("days_flown"),
        F.sum("total_distance").alias("total_distance"),
    )


DAY = ["TAIL_NUMBER", "YEAR", "MONTH", "DAY"]
LEG_ORDER = ["DEPARTURE_TIME", "SourceYear", "FLIGHT_ID"]
#: Minutes of delay from which a flight counts as late.
LATE_MINUTES = 15


def numbered_legs(staged: DataFrame) -> DataFrame:
    """Flown legs (tail and time present, not cancelled) in the order of each tail's day.

    Adds ``leg``, counted from 1 by departure time, source year and flight id,
    and ``previous``, the leg before it as a struct of its destination and
    arrival delay, NULL for the first.

    A placeholder tail number can gather very many legs on one day.  Legs are
    therefore ordered within a departure minute; a table with one row per
    minute flown gives each minute its offset and the leg before it.  The
    staged time is exactly HH:MM:SS, so minutes follow the leg order.
    """
    legs = staged.filter(
        F.col("TAIL_NUMBER").isNotNull()
        & F.col("DEPARTURE_TIME").isNotNull()
        & ~F.coalesce(F.col("CANCELLED"), F.lit(False))
    ).select(
        *DAY, *LEG_ORDER, "AIRLINE", "ORIGIN_AIRPORT", "DEPARTURE_DELAY",
        F.struct("DESTINATION_AIRPORT", "ARRIVAL_DELAY").alias("_end"),
        F.substring("DEPARTURE_TIME", 1, 5).alias("_minute"),
    )
    minute = [*DAY, "_minute"]
    within = Window.partitionBy(*minute).orderBy(*LEG_ORDER)
    ranked = legs.withColumns({"_rank": F.row_number().over(within), "_before": F.lag("_end").over(within)})
    minutes = legs.groupBy(*minute).agg(F.count("*").alias("_n"), F.max_by("_end", F.struct(*LEG_ORDER)).alias("_last"))
    across = Window.partitionBy(*DAY).orderBy("_minute")
    offsets = minutes.select(
        *minute,
        (F.sum("_n").over(across) - F.col("_n")).alias("_offset"),
        F.lag("_last").over(across).alias("_earlier"),
    )
    return ranked.join(offsets, minute).select(
        *DAY, "AIRLINE", "ORIGIN_AIRPORT", "DEPARTURE_DELAY",
        (F.col("_offset") + F.col("_rank")).cast("int").alias("leg"),
        F.coalesce("_before", "_earlier").alias("previous"),
    )


def _connects() -> Column:
    """True when a leg starts where the previous one ended; False when either place is unknown."""
    return F.coalesce(F.col("ORIGIN_AIRPORT") == F.col("previous.DESTINATION_AIRPORT"), F.lit(False))


def tail_rotation_breaks(staged: DataFrame) -> DataFrame:
    """Legs of one aircraft on one day, from the second on, that do not start where the previous leg ended."""
    return numbered_legs(staged).filter((F.col("leg") > 1) & ~_connects()).select(
        *DAY, "leg", F.col("previous.DESTINATION_AIRPORT").alias("prev_destination"), F.col("ORIGIN_AIRPORT").alias("origin")
    )


def late_aircraft_knock_on(staged: DataFrame) -> DataFrame:
    """Per carrier and flight month: turnarounds, those after a late arrival, and how many of these leave late too.

    A turnaround is a leg that starts where the aircraft's previous leg of the
    day ended, with both delays known.
    """
    turnarounds = numbered_legs(staged).filter(
        _connects() & F.col("previous.ARRIVAL_DELAY").isNotNull() & F.col("DEPARTURE_DELAY").isNotNull()
    )
    late = F.col("previous.ARRIVAL_DELAY") >= LATE_MINUTES
    counts = turnarounds.groupBy("AIRLINE", "YEAR", "MONTH").agg(
        F.count("*").alias("turnarounds"),
        F.count_if(late).alias("late_inbound"),
        F.count_if(late & (F.col("DEPARTURE_DELAY") >= LATE_MINUTES)).alias("knock_on"),
    )
    share = F.when(F.col("late_inbound") > 0, percent(F.col("knock_on"), F.col("late_inbound")))
    return counts.withColumn("knock_on_share", share)


def distinct_tails_approx(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per carrier code and flight month: flights with a tail number, approximate distinct tails.

    HyperLogLog++ sketches merge map-side, so a heavy carrier never gathers
    its tail numbers in one task.
    """
    return (
        staged.filter(F.col("TAIL_NUMBER").isNotNull())
        .groupBy("AIRLINE", "YEAR", "MONTH")
        .agg(
            F.count("*").alias("flights"),
            F.approx_count_distinct("TAIL_NUMBER", rsd).cast("bigint").alias("tails"),
        )
    )
