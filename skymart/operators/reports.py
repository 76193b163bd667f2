"""Reports over the star schema.

Every report first aggregates the facts by integer keys (partial aggregation
runs before the shuffle, so a hot route or carrier becomes one row per task),
then joins the few resulting rows to the small dimensions and regroups by
the grouping names.  Means and rates are formed only after that regrouping,
so codes sharing a name merge exactly.  ``wh`` is any object with ``facts``,
``dim_date``, ``dim_airline`` and ``dim_airport`` DataFrames.

Means are integers truncated toward zero; rates are 100.0 * part / whole as
doubles; group thresholds keep groups with strictly more rows than given.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions.values import percent, truncated_mean
from skymart.schemas import SOURCE_YEARS

# Facts whose contents one task compares at most, as long as they differ.
FACTS_PER_TASK = 1 << 20


def _cancelled() -> Column:
    return F.col("CancelledFlag").cast("int")


def _airports(wh, key: str, name: str | None, state: str | None = None, code: str | None = None) -> DataFrame:
    cols = [F.col("AirportKey").alias(key)]
    if name:
        cols.append(F.col("Airport").alias(name))
    if state:
        cols.append(F.col("State").alias(state))
    if code:
        cols.append(F.col("IATA_CODE").alias(code))
    return wh.dim_airport.select(*cols)


def _sum_of(cols: list[str]) -> list[Column]:
    return [F.sum(c).alias(c) for c in cols]


def route_avg_delay(wh, more_than: int = 50) -> DataFrame:
    """Mean arrival delay per directed route of airport names and states."""
    per_key = wh.facts.groupBy("OriginAirportKey", "DestAirportKey").agg(
        F.sum("ArrivalDelay").alias("s"), F.count("ArrivalDelay").alias("c"), F.count("*").alias("n")
    )
    names = ["Origin", "OriginState", "Destination", "DestinationState"]
    g = (
        per_key.join(_airports(wh, "OriginAirportKey", "Origin", "OriginState"), "OriginAirportKey")
        .join(_airports(wh, "DestAirportKey", "Destination", "DestinationState"), "DestAirportKey")
        .groupBy(*names)
        .agg(*_sum_of(["s", "c", "n"]))
        .filter(F.col("n") > more_than)
    )
    return g.select(*names, truncated_mean("s", "c").alias("AvgArrivalDelay")).orderBy(
        F.col("AvgArrivalDelay").desc_nulls_last(), *names
    )


def airport_roles(facts: DataFrame) -> DataFrame:
    """Each fact as an Origin row (departure delay) and a Destination row (arrival delay), in one scan."""
    return facts.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("Origin").alias("AirportRole"),
                    F.col("OriginAirportKey").alias("AirportKey"),
                    F.col("DepartureDelay").alias("Delay"),
                ),
                F.struct(
                    F.lit("Destination").alias("AirportRole"),
                    F.col("DestAirportKey").alias("AirportKey"),
                    F.col("ArrivalDelay").alias("Delay"),
                ),
            )
        )
    )


def airport_role_delay(wh, more_than: int = 50) -> DataFrame:
    """Mean delay per airport name, state and role (departure as origin, arrival as destination)."""
    per_key = airport_roles(wh.facts).groupBy("AirportRole", "AirportKey").agg(
        F.sum("Delay").alias("s"), F.count("Delay").alias("c"), F.count("*").alias("n")
    )
    keys = ["AirportName", "State", "AirportRole"]
    g = (
        per_key.join(_airports(wh, "AirportKey", "AirportName", "State"), "AirportKey")
        .groupBy(*keys)
        .agg(*_sum_of(["s", "c", "n"]))
        .filter(F.col("n") > more_than)
    )
    return g.select(
        *keys, truncated_mean("s", "c").alias("AvgDelay"), F.col("n").alias("NumFlights")
    ).orderBy(F.col("AvgDelay").desc_nulls_last(), *keys)


def _route_names(wh, per_key: DataFrame) -> DataFrame:
    return per_key.join(_airports(wh, "OriginAirportKey", "Origin"), "OriginAirportKey").join(
        _airports(wh, "DestAirportKey", "Destination"), "DestAirportKey"
    )


def route_total_distance(wh) -> DataFrame:
    """Total distance per directed route of airport names, cancelled flights included."""
    per_key = wh.facts.groupBy("OriginAirportKey", "DestAirportKey").agg(
        F.sum("Distance").alias("TotalDistance")
    )
    g = _route_names(wh, per_key).groupBy("Origin", "Destination").agg(
        F.sum("TotalDistance").cast("bigint").alias("TotalDistance")
    )
    return g.orderBy(F.col("TotalDistance").desc_nulls_last(), "Origin", "Destination")


def route_cancel_rate(wh, more_than: int = 50) -> DataFrame:
    """Cancellation percentage per directed route of airport names."""
    per_key = wh.facts.groupBy("OriginAirportKey", "DestAirportKey").agg(
        F.sum(_cancelled()).alias("k"), F.count("*").alias("n")
    )
    g = (
        _route_names(wh, per_key)
        .groupBy("Origin", "Destination")
        .agg(*_sum_of(["k", "n"]))
        .filter(F.col("n") > more_than)
    )
    return g.select(
        "Origin", "Destination", percent(F.col("k"), F.col("n")).alias("CancellationRate")
    ).orderBy(F.col("CancellationRate").desc(), "Origin", "Destination")


def _airline_month(wh, per_key: DataFrame) -> DataFrame:
    airlines = wh.dim_airline.select("AirlineKey", "Airline")
    dates = wh.dim_date.select("DateKey", "Year", "Month")
    return per_key.join(airlines, "AirlineKey").join(dates, "DateKey")


def _airline_month_totals(wh) -> DataFrame:
    per_key = wh.facts.groupBy("AirlineKey", "DateKey").agg(
        F.count("*").alias("n"),
        F.sum(_cancelled()).alias("k"),
        F.sum("ArrivalDelay").alias("sa"),
        F.count("ArrivalDelay").alias("ca"),
        F.sum("DepartureDelay").alias("sd"),
        F.count("DepartureDelay").alias("cd"),
    )
    return _airline_month(wh, per_key).groupBy("Airline", "Year", "Month").agg(
        *_sum_of(["n", "k", "sa", "ca", "sd", "cd"])
    )


def airline_monthly_delay(wh) -> DataFrame:
    """Mean arrival and departure delay per airline name, flight year and month."""
    g = _airline_month_totals(wh)
    return g.select(
        "Airline", "Year", "Month",
        truncated_mean("sa", "ca").alias("AvgArrivalDelay"),
        truncated_mean("sd", "cd").alias("AvgDepartureDelay"),
    ).orderBy("Year", "Month", F.col("AvgArrivalDelay").desc_nulls_last(), "Airline")


def airline_monthly_flights(wh) -> DataFrame:
    """Number of flights per airline name, flight year and month."""
    per_key = wh.facts.groupBy("AirlineKey", "DateKey").agg(F.count("*").alias("n"))
    g = _airline_month(wh, per_key).groupBy("Airline", "Year", "Month").agg(
        F.sum("n").cast("bigint").alias("TotalFlights")
    )
    return g.orderBy("Year", "Month", F.col("TotalFlights").desc(), "Airline")


def airline_monthly_cancel_rate(wh, more_than: int = 100) -> DataFrame:
    """Cancellation percentage per airline name, flight year and month."""
    per_key = wh.facts.groupBy("AirlineKey", "DateKey").agg(
        F.sum(_cancelled()).alias("k"), F.count("*").alias("n")
    )
    g = (
        _airline_month(wh, per_key)
        .groupBy("Airline", "Year", "Month")
        .agg(*_sum_of(["k", "n"]))
        .filter(F.col("n") > more_than)
    )
    return g.select(
        "Airline", "Year", "Month", percent(F.col("k"), F.col("n")).alias("CancellationRate")
    ).orderBy("Year", "Month", F.col("CancellationRate").desc(), "Airline")


def airline_monthly_scorecard(wh) -> DataFrame:
    """Flights, cancellations, rate and mean delays per airline name, year and month."""
    g = _airline_month_totals(wh)
    return g.select(
        "Airline", "Year", "Month",
        F.col("n").cast("bigint").alias("TotalFlights"),
        F.col("k").cast("bigint").alias("Cancelled"),
        percent(F.col("k"), F.col("n")).alias("CancellationRate"),
        truncated_mean("sa", "ca").alias("AvgArrivalDelay"),
        truncated_mean("sd", "cd").alias("AvgDepartureDelay"),
    ).orderBy("Year", "Month", F.col("TotalFlights").desc(), "Airline")


def dest_state_cancel_rate(wh, more_than: int = 50) -> DataFrame:
    """Cancellation percentage per destination state."""
    per_key = wh.facts.groupBy("DestAirportKey").agg(
        F.sum(_cancelled()).alias("k"), F.count("*").alias("n")
    )
    g = (
        per_key.join(_airports(wh, "DestAirportKey", None, "DestState"), "DestAirportKey")
        .groupBy("DestState")
        .agg(*_sum_of(["k", "n"]))
        .filter(F.col("n") > more_than)
    )
    return g.select("DestState", percent(F.col("k"), F.col("n")).alias("CancellationRate")).orderBy(
        F.col("CancellationRate").desc(), "DestState"
    )


def daily_cancellations(wh) -> DataFrame:
    """Cancelled flights per day of month, pooled over months and years, zeros kept."""
    per_key = wh.facts.groupBy("DateKey").agg(F.sum(_cancelled()).alias("k"))
    g = per_key.join(wh.dim_date.select("DateKey", "Day"), "DateKey").groupBy("Day").agg(
        F.sum("k").cast("bigint").alias("DailyCancellations")
    )
    return g.orderBy(F.col("DailyCancellations").desc(), "Day")


def airport_monthly_traffic(wh) -> DataFrame:
    """Departures, arrivals and cancelled departures per airport code and flight month."""
    sides = wh.facts.select(
        "DateKey",
        F.inline(
            F.array(
                F.struct(
                    F.col("OriginAirportKey").alias("AirportKey"),
                    F.lit(1).alias("dep"), F.lit(0).alias("arr"), _cancelled().alias("cdep"),
                ),
                F.struct(
                    F.col("DestAirportKey").alias("AirportKey"),
                    F.lit(0).alias("dep"), F.lit(1).alias("arr"), F.lit(0).alias("cdep"),
                ),
            )
        ),
    )
    per_key = sides.groupBy("AirportKey", "DateKey").agg(*_sum_of(["dep", "arr", "cdep"]))
    g = (
        per_key.join(_airports(wh, "AirportKey", None, code="IATA_CODE"), "AirportKey")
        .join(wh.dim_date.select("DateKey", "Year", "Month"), "DateKey")
        .groupBy("IATA_CODE", "Year", "Month")
        .agg(*_sum_of(["dep", "arr", "cdep"]))
    )
    return g.select(
        "IATA_CODE", "Year", "Month",
        F.col("dep").cast("bigint").alias("departures"),
        F.col("arr").cast("bigint").alias("arrivals"),
        F.col("cdep").cast("bigint").alias("cancelled_departures"),
    )


def state_pair_flows(wh) -> DataFrame:
    """Flights and distance between origin and destination states, directed."""
    per_key = wh.facts.groupBy("OriginAirportKey", "DestAirportKey").agg(
        F.count("*").alias("n"), F.sum("Distance").alias("d")
    )
    g = (
        per_key.join(_airports(wh, "OriginAirportKey", None, "origin_state"), "OriginAirportKey")
        .join(_airports(wh, "DestAirportKey", None, "dest_state"), "DestAirportKey")
        .groupBy("origin_state", "dest_state")
        .agg(*_sum_of(["n", "d"]))
    )
    return g.select(
        "origin_state", "dest_state",
        F.col("n").cast("bigint").alias("flights"),
        F.col("d").cast("bigint").alias("total_distance"),
    )


def cancel_reason_monthly(wh) -> DataFrame:
    """Cancelled flights per flight month and cancellation reason."""
    per_key = wh.facts.filter(F.col("CancelledFlag")).groupBy("DateKey", "CancelReason").agg(
        F.count("*").alias("n")
    )
    g = (
        per_key.join(wh.dim_date.select("DateKey", "Year", "Month"), "DateKey")
        .groupBy("Year", "Month", "CancelReason")
        .agg(F.sum("n").cast("bigint").alias("cancelled"))
    )
    return g


def departure_hour_delay(wh) -> DataFrame:
    """Mean departure and arrival delay by hour of actual departure."""
    hour = F.substring("DepartureTime", 1, 2).try_cast("int")
    g = wh.facts.filter(F.col("DepartureTime").isNotNull()).groupBy(hour.alias("hour")).agg(
        F.count("*").alias("flights"),
        F.sum("DepartureDelay").alias("sd"), F.count("DepartureDelay").alias("cd"),
        F.sum("ArrivalDelay").alias("sa"), F.count("ArrivalDelay").alias("ca"),
    )
    return g.select(
        "hour", "flights",
        truncated_mean("sd", "cd").alias("avg_departure_delay"),
        truncated_mean("sa", "ca").alias("avg_arrival_delay"),
    )


def arrival_delay_histogram(wh, width: int = 15) -> DataFrame:
    """Arrival delay in ``width``-minute buckets per airline name (bucket = floor to a multiple)."""
    bucket = (F.col("ArrivalDelay") - F.pmod(F.col("ArrivalDelay"), F.lit(width))).cast("int")
    per_key = (
        wh.facts.filter(F.col("ArrivalDelay").isNotNull())
        .groupBy("AirlineKey", bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )
    return (
        per_key.join(wh.dim_airline.select("AirlineKey", "Airline"), "AirlineKey")
        .groupBy("Airline", "bucket")
        .agg(F.sum("n").cast("bigint").alias("flights"))
    )


def _route_codes(wh, per_key: DataFrame) -> DataFrame:
    return per_key.join(_airports(wh, "OriginAirportKey", None, code="origin_code"), "OriginAirportKey").join(
        _airports(wh, "DestAirportKey", None, code="dest_code"), "DestAirportKey"
    )


def route_scorecard(wh) -> DataFrame:
    """Per directed route of airport codes: flights, cancellations, rate, mean delays, distance."""
    per_key = wh.facts.groupBy("OriginAirportKey", "DestAirportKey").agg(
        F.count("*").alias("n"),
        F.sum(_cancelled()).alias("k"),
        F.sum("ArrivalDelay").alias("sa"), F.count("ArrivalDelay").alias("ca"),
        F.sum("DepartureDelay").alias("sd"), F.count("DepartureDelay").alias("cd"),
        F.sum("Distance").alias("d"),
    )
    g = _route_codes(wh, per_key).groupBy("origin_code", "dest_code").agg(
        *_sum_of(["n", "k", "sa", "ca", "sd", "cd", "d"])
    )
    return g.select(
        "origin_code", "dest_code",
        F.col("n").cast("bigint").alias("flights"),
        F.col("k").cast("bigint").alias("cancelled"),
        percent(F.col("k"), F.col("n")).alias("cancel_rate"),
        truncated_mean("sa", "ca").alias("avg_arrival_delay"),
        truncated_mean("sd", "cd").alias("avg_departure_delay"),
        F.col("d").cast("bigint").alias("total_distance"),
    )


def top_routes_per_airline(wh, k: int = 5) -> DataFrame:
    """The ``k`` busiest directed routes (airport codes) of each airline code."""
    per_key = wh.facts.groupBy("AirlineKey", "OriginAirportKey", "DestAirportKey").agg(
        F.count("*").alias("n")
    )
    routes = (
        _route_codes(wh, per_key)
        .join(wh.dim_airline.select("AirlineKey", "IATA_CODE"), "AirlineKey")
        .groupBy("IATA_CODE", "origin_code", "dest_code")
        .agg(F.sum("n").cast("bigint").alias("flights"))
    )
    w = Window.partitionBy("IATA_CODE").orderBy(F.col("flights").desc(), "origin_code", "dest_code")
    return (
        routes.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("IATA_CODE", "rank", "origin_code", "dest_code", "flights")
    )


def route_delay_quantiles_approx(wh, min_flights: int = 20, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile arrival delay per directed route of codes.

    ``percentile_approx`` keeps a mergeable quantile sketch per route, built
    map-side, so a hot route never gathers its values in one task.  With
    ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    per_key = (
        wh.facts.filter(F.col("ArrivalDelay").isNotNull())
        .groupBy("OriginAirportKey", "DestAirportKey")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("ArrivalDelay", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .filter(F.col("n") >= min_flights)
    )
    return _route_codes(wh, per_key).select(
        "origin_code", "dest_code", "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def route_count_distinct_approx(wh, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct directed routes per airline code and flight year (HyperLogLog++)."""
    route = F.col("OriginAirportKey").cast("bigint") * F.lit(1 << 32) + F.col("DestAirportKey").cast("bigint")
    # dim_date is small; Spark's planner broadcasts it from its file size.
    per_key = wh.facts.join(wh.dim_date.select("DateKey", "Year"), "DateKey").groupBy(
        "AirlineKey", "Year"
    ).agg(F.count("*").alias("flights"), F.approx_count_distinct(route, rsd).alias("routes"))
    return per_key.join(wh.dim_airline.select("AirlineKey", "IATA_CODE"), "AirlineKey").select(
        "IATA_CODE", "Year", "flights", F.col("routes").cast("bigint")
    )


def carrier_ontime_share(wh, late_from: int = 15) -> DataFrame:
    """Flown flights per airline name and month, and the share arriving less than ``late_from`` minutes late."""
    per_key = wh.facts.filter(~F.col("CancelledFlag")).groupBy("AirlineKey", "DateKey").agg(
        F.count("*").alias("n"), F.count_if(F.col("ArrivalDelay") < late_from).alias("k")
    )
    g = _airline_month(wh, per_key).groupBy("Airline", "Year", "Month").agg(*_sum_of(["n", "k"]))
    return g.select(
        "Airline", "Year", "Month", F.col("n").alias("FlownFlights"), F.col("k").alias("OntimeFlights"),
        percent(F.col("k"), F.col("n")).alias("OntimeShare"),
    )


def airport_departure_bank_load(wh) -> DataFrame:
    """Departures per airport code and hour of actual departure, each airport's hours ranked by load."""
    hour = F.substring("DepartureTime", 1, 2).cast("int")
    flown = wh.facts.filter(~F.col("CancelledFlag") & F.col("DepartureTime").isNotNull())
    per_hour = flown.groupBy("OriginAirportKey", hour.alias("hour")).agg(F.count("*").alias("departures"))
    busiest = Window.partitionBy("IATA_CODE").orderBy(F.desc("departures"), "hour")
    return per_hour.join(_airports(wh, "OriginAirportKey", None, code="IATA_CODE"), "OriginAirportKey").select(
        "IATA_CODE", "hour", "departures", F.row_number().over(busiest).alias("bank_rank")
    )


def _year_pairs(years: Sequence[int]) -> Column:
    """Pairs (year, prev_year) of neighbours in ``years`` that a row of ``SourceYear`` takes part in."""
    pairs = F.array(*[F.struct(F.lit(b).alias("year"), F.lit(a).alias("prev_year")) for a, b in pairwise(years)])
    return F.filter(pairs, lambda p: F.col("SourceYear").isin(p["year"], p["prev_year"]))


def route_delay_trend(wh, years: Sequence[int] = SOURCE_YEARS) -> DataFrame:
    """Change of mean arrival delay between neighbouring source years, per directed route flown in both."""
    route = ["OriginAirportKey", "DestAirportKey"]
    totals = wh.facts.groupBy(*route, "SourceYear").agg(
        F.count_if(~F.col("CancelledFlag")).alias("flown"), F.sum("ArrivalDelay").alias("s"), F.count("ArrivalDelay").alias("c")
    ).filter("flown > 0")
    means = totals.select(*route, "SourceYear", truncated_mean("s", "c").alias("mean"), F.inline(_year_pairs(years)))
    later = F.col("SourceYear") == F.col("year")
    both = means.groupBy(*route, "year", "prev_year").agg(
        F.count("*").alias("n"), F.max(F.when(~later, F.col("mean"))).alias("prev_avg_delay"), F.max(F.when(later, F.col("mean"))).alias("avg_delay")
    ).filter("n = 2")
    return _route_codes(wh, both).select(
        "origin_code", "dest_code", "year", "prev_year", "prev_avg_delay", "avg_delay", (F.col("avg_delay") - F.col("prev_avg_delay")).alias("change")
    )


def airline_route_changes(wh, years: Sequence[int] = SOURCE_YEARS) -> DataFrame:
    """Directed routes that an airline flies in only one of two neighbouring source years."""
    key = ["AirlineKey", "OriginAirportKey", "DestAirportKey"]
    flown = wh.facts.filter(~F.col("CancelledFlag")).groupBy(*key, "SourceYear").agg(F.count("*").alias("n"))
    change = F.when(F.max("SourceYear") == F.col("year"), "started").otherwise("ended")
    once = flown.select(*key, "SourceYear", "n", F.inline(_year_pairs(years))).groupBy(*key, "year").agg(
        F.count("*").alias("seen"), change.alias("change"), F.sum("n").alias("flights")
    ).filter("seen = 1")
    return _route_codes(wh, once).join(wh.dim_airline.select("AirlineKey", "IATA_CODE"), "AirlineKey").select(
        "IATA_CODE", "origin_code", "dest_code", "year", "change", "flights"
    )


CUBE_SUMS = (
    "flights", "cancelled", "arrival_delay_sum", "arrival_delays", "departure_delay_sum", "departure_delays", "total_distance",
)


def flight_cube(wh) -> DataFrame:
    """Totals for all time, per year and per month, each with and without airline name and destination state.

    The facts are summed once to months, airlines and states; the twelve
    groupings start from those few rows.
    """
    per_key = wh.facts.groupBy("DateKey", "AirlineKey", "DestAirportKey").agg(
        F.count("*").alias("flights"), F.count_if("CancelledFlag").alias("cancelled"),
        F.sum("ArrivalDelay").alias("arrival_delay_sum"), F.count("ArrivalDelay").alias("arrival_delays"),
        F.sum("DepartureDelay").alias("departure_delay_sum"), F.count("DepartureDelay").alias("departure_delays"),
        F.sum("Distance").alias("total_distance"),
    )
    keys = ["Year", "Month", "Airline", "DestState"]
    named = _airline_month(wh, per_key).join(_airports(wh, "DestAirportKey", None, "DestState"), "DestAirportKey")
    monthly = named.groupBy(*keys).agg(*_sum_of(CUBE_SUMS))
    ways = [t + a + s for t in ([], ["Year"], ["Year", "Month"]) for a in ([], ["Airline"]) for s in ([], ["DestState"])]
    totals = monthly.groupingSets([[F.col(c) for c in way] for way in ways], *keys).agg(
        *[F.grouping(c).alias(f"all_{c}") for c in keys], *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in CUBE_SUMS]
    )
    level = F.when(F.col("all_Year") == 1, "all").when(F.col("all_Month") == 1, "year").otherwise("month")
    by = [(F.col(f"all_{c}") == 0).alias(name) for c, name in (("Airline", "by_airline"), ("DestState", "by_state"))]
    return totals.select(level.alias("time_level"), *by, *keys, *CUBE_SUMS)


def carrier_like_for_like_delay(wh) -> DataFrame:
    """Mean arrival delay per airline code against its rivals' in the same markets.

    A market is a directed route in one month.  Each of an airline's flights
    is held against the mean of the other airlines' flights in its market;
    flights without rivals are left out.
    """
    market = ["OriginAirportKey", "DestAirportKey", "Year", "Month"]
    flown = wh.facts.filter(~F.col("CancelledFlag") & F.col("ArrivalDelay").isNotNull())
    # Months are looked up first, as there are far more groups per day than per month.
    dated = flown.join(wh.dim_date.select("DateKey", "Year", "Month"), "DateKey")
    own = dated.groupBy("AirlineKey", *market).agg(F.count("*").alias("n"), F.sum("ArrivalDelay").alias("s"))
    # One row per airline in a market, so its window stays small however many flights it has.
    whole = Window.partitionBy(*market)
    rivals = own.select("AirlineKey", "n", "s", (F.sum("n").over(whole) - F.col("n")).alias("rn"), (F.sum("s").over(whole) - F.col("s")).alias("rs"))
    compared = rivals.filter("rn > 0").groupBy("AirlineKey").agg(
        F.sum("n").alias("compared_flights"), F.sum("s").alias("own"), F.sum(F.col("n") * F.col("rs") / F.col("rn")).alias("others")
    )
    return compared.join(wh.dim_airline.select("AirlineKey", "IATA_CODE"), "AirlineKey").select(
        "IATA_CODE", "compared_flights",
        (F.col("own") / F.col("compared_flights")).alias("own_delay"), (F.col("others") / F.col("compared_flights")).alias("rival_delay"),
    )


def fact_differences(old, new) -> DataFrame:
    """Contents of facts that warehouses ``old`` and ``new`` hold a different number of times.

    A fact's content is its date, codes and measures.  Surrogate keys, fact
    ids and names may differ.  Both sides are counted in one grouping.

    Nearly every fact has a content of its own, so counting before the shuffle
    would only fill a task's memory and spill.  Very many facts are therefore
    dealt out by content first, in parts that one task can count in memory.
    """
    content = ["DateKey", "airline_code", "origin_code", "dest_code", "Distance", "ArrivalDelay", "DepartureDelay", "CancelledFlag", "DepartureTime", "CancelReason"]

    def contents(wh, is_new: bool) -> DataFrame:
        airlines = wh.dim_airline.select("AirlineKey", F.col("IATA_CODE").alias("airline_code"))
        coded = wh.facts.join(airlines, "AirlineKey", "left")
        for key, name in (("OriginAirportKey", "origin_code"), ("DestAirportKey", "dest_code")):
            coded = coded.join(_airports(wh, key, None, code=name), key, "left")
        return coded.select(*content, F.lit(is_new).alias("is_new"))

    both = contents(old, False).unionByName(contents(new, True))
    parts = (old.facts.count() + new.facts.count()) // FACTS_PER_TASK
    if parts > both.sparkSession.sparkContext.defaultParallelism:
        both = both.repartition(parts, *content)
    counts = both.groupBy(*content).agg(F.count_if(~F.col("is_new")).alias("old_count"), F.count_if("is_new").alias("new_count"))
    return counts.filter("old_count != new_count")
