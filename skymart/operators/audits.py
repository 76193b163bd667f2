"""Audits of deliveries, staging and the warehouse.

Each audit is a DataFrame-in, DataFrame-out function.  None collects rows to
the driver; "first n" lists use a ranked window that Spark limits per group
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions.values import date_key, present, text_length, time_issue, warehouse_time
from skymart.schemas import AIRPORT_LIMITS, CARRIER_LIMITS, FLIGHT_LIMITS
from skymart.sources.raw import current_lines

FIRST_N = 10


def _first_n(df: DataFrame, by: list[str], order: list, value, n: int, name: str) -> DataFrame:
    """Per group ``by``, the array of ``value`` of the first ``n`` rows by ``order``."""
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n)
    return ranked.groupBy(*by).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("_rank").alias("r"), value.alias("v")))),
            lambda x: x["v"],
        ).alias(name)
    )


def invalid_time_values(classified: DataFrame, n: int = FIRST_N) -> DataFrame:
    """Per source year, staged lines whose delivered time is not exactly HH:MM:SS in range.

    ``bad_count`` counts them; ``first_values`` lists the first ``n`` distinct
    bad values in order of first position (file, then line), as delivered; all
    missing tokens are one value, shown as NULL.
    """
    bad = classified.filter(
        (F.col("status") == "staged") & F.col("t_DEPARTURE_TIME").isNull()
    ).select("SourceYear", F.col("DEPARTURE_TIME").alias("value"), "src_file", "line_no")
    counts = bad.groupBy("SourceYear").agg(F.count(F.lit(1)).alias("bad_count"))
    firsts = bad.groupBy("SourceYear", "value").agg(
        F.min(F.struct("src_file", "line_no")).alias("_first")
    )
    lists = _first_n(firsts, ["SourceYear"], ["_first"], F.col("value"), n, "first_values")
    return counts.join(lists, "SourceYear").select("SourceYear", "bad_count", "first_values")


def invalid_time_rows(staged: DataFrame, n: int = FIRST_N) -> DataFrame:
    """Per source year, staged flights without a usable time: count and first ``n`` FLIGHT_IDs."""
    bad = staged.filter(F.col("DEPARTURE_TIME").isNull()).select("SourceYear", "FLIGHT_ID")
    counts = bad.groupBy("SourceYear").agg(F.count(F.lit(1)).alias("bad_count"))
    lists = _first_n(bad, ["SourceYear"], ["FLIGHT_ID"], F.col("FLIGHT_ID"), n, "first_ids")
    return counts.join(lists, "SourceYear").select("SourceYear", "bad_count", "first_ids")


def conform_type_rejects(classified: DataFrame) -> DataFrame:
    """Current lines failing a parse rule: first failing field, kind and delivered text."""
    return classified.filter(F.col("reject_reason").isNotNull()).select(
        "src_file",
        "line_no",
        "SourceYear",
        F.col("reject_reason").alias("reason"),
        F.col("reject_value").alias("value"),
    )


def orphan_flights(classified: DataFrame) -> DataFrame:
    """Current lines whose carrier or an airport is not listed for their year (parsing ignored)."""
    return classified.filter(
        F.col("bad_airline") | F.col("bad_origin") | F.col("bad_destination")
    ).select(
        "src_file", "line_no", "SourceYear", "AIRLINE", "ORIGIN_AIRPORT",
        "DESTINATION_AIRPORT", "bad_airline", "bad_origin", "bad_destination",
    )


def fk_violations(lines: DataFrame) -> DataFrame:
    """Per (SourceYear, fk, code): lines using a non-NULL code the year does not list.

    ``lines`` carries the three codes and their ``bad_*`` flags (classified
    or orphaned lines).  One pass: each line yields one row per failed code,
    and the partial aggregation before the shuffle keeps a hot code cheap.
    """
    failed = F.array_compact(F.array(*[
        F.when(F.col(flag) & F.col(fk).isNotNull(), F.struct(F.lit(fk).alias("fk"), F.col(fk).alias("code")))
        for fk, flag in (
            ("AIRLINE", "bad_airline"),
            ("ORIGIN_AIRPORT", "bad_origin"),
            ("DESTINATION_AIRPORT", "bad_destination"),
        )
    ]))
    return (
        lines.select("SourceYear", F.explode(failed).alias("v"))
        .groupBy("SourceYear", F.col("v.fk").alias("fk"), F.col("v.code").alias("code"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def quarantine_by_file(per_file: DataFrame) -> DataFrame:
    """Per flight file: current lines, rejected, orphaned and staged counts.

    ``per_file`` holds those counts per (SourceYear, src_file), as staging
    stores them; a file is reported once, with one of its source years.
    """
    return per_file.groupBy("src_file").agg(
        F.first("SourceYear").alias("SourceYear"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("lines", "rejected", "orphaned", "staged")],
    )


def duplicate_flight_rows(raw: DataFrame) -> DataFrame:
    """Lines delivered more than once within one delivery (identical rows).

    Nearly every line is a group of its own, so lines are spread evenly before
    they are counted.  The number of partitions is given, because Spark would
    merge them by their compressed size, which is tiny for so many groups.
    """
    partitions = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        raw.select("src_file", "line_no", "received_at")
        .repartition(partitions, "src_file", "line_no", "received_at")
        .groupBy("src_file", "line_no", "received_at")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def redelivered_files(raw: DataFrame) -> DataFrame:
    """Files delivered more than once: what the latest delivery changed, added or removed.

    Lines are compared between the first and the latest delivery of a file on
    the sixteen flight fields, exactly, NULL equal to NULL.  The work is one
    aggregation per (file, line) and one per file; the per-file table has one
    row per file, so the adaptive planner broadcasts it when it is small.
    """
    fields = [c for c in raw.columns if c not in ("src_file", "line_no", "source_year", "received_at")]
    per_file = (
        raw.groupBy("src_file")
        .agg(
            F.count_distinct("received_at").alias("deliveries"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("deliveries") >= 2)
    )
    rows = raw.join(per_file.select("src_file", "first_received", "last_received"), "src_file")
    in_first = F.col("received_at") == F.col("first_received")
    in_last = F.col("received_at") == F.col("last_received")
    lines = rows.groupBy("src_file", "line_no").agg(
        F.max(in_first).alias("in_first"),
        F.max(in_last).alias("in_last"),
        F.first(F.when(in_first, F.struct(*fields)), ignorenulls=True).alias("first_row"),
        F.first(F.when(in_last, F.struct(*fields)), ignorenulls=True).alias("last_row"),
    )
    both = F.col("in_first") & F.col("in_last")
    changed = both & ~F.col("first_row").eqNullSafe(F.col("last_row"))
    per_line = lines.groupBy("src_file").agg(
        F.count_if(F.col("in_first")).alias("lines_first"),
        F.count_if(F.col("in_last")).alias("lines_last"),
        F.count_if(changed).alias("changed_lines"),
        F.count_if(F.col("in_last") & ~F.col("in_first")).alias("added_lines"),
        F.count_if(F.col("in_first") & ~F.col("in_last")).alias("removed_lines"),
    )
    return per_file.join(per_line, "src_file").select(
        "src_file",
        F.col("deliveries").cast("int").alias("deliveries"),
        "first_received",
        "last_received",
        "lines_first",
        "lines_last",
        "changed_lines",
        "added_lines",
        "removed_lines",
    )


# Path of a monthly flight file: flights/<year>/<month>/...
MONTH_PATH = r"flights/([0-9]{4})/([0-9]{2})/"


def late_file_arrivals(raw: DataFrame, min_days: int = 14) -> DataFrame:
    """Deliveries arriving ``min_days`` or more after the end of the month their path covers.

    ``days_late`` is the whole number of days, rounded down, from the first
    instant of the following month to ``received_at``, both without time zone.
    """
    d = raw.groupBy("src_file", "received_at").agg(F.count_distinct("line_no").alias("lines"))
    year = F.regexp_extract("src_file", MONTH_PATH, 1).try_cast("int")
    month = F.regexp_extract("src_file", MONTH_PATH, 2).try_cast("int")
    month_start = F.make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    next_month = F.timestamp_add("MONTH", F.lit(1), month_start)
    received = F.col("received_at").cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", next_month, received)
    days = F.floor(seconds / F.lit(86_400)).cast("int")
    return (
        d.filter(month.between(1, 12))
        .select("src_file", "received_at", days.alias("days_late"), "lines")
        .filter(F.col("days_late") >= min_days)
    )


def string_length_violations(flight_raw: DataFrame, carrier_raw: DataFrame, airport_raw: DataFrame) -> DataFrame:
    """Delivered values longer than their staging column allows, in current lines of all three tables."""
    specs = (
        ("flight_rows", flight_raw, FLIGHT_LIMITS),
        ("carrier_lists", carrier_raw, CARRIER_LIMITS),
        ("airport_lists", airport_raw, AIRPORT_LIMITS),
    )
    parts = []
    for tbl, raw, limits in specs:
        lines = current_lines(raw)
        checks = F.array(*[
            F.when(text_length(present(c)) > n, F.struct(F.lit(c).alias("col"), text_length(c).alias("length")))
            for c, n in limits.items()
        ])
        parts.append(
            lines.select("src_file", "line_no", F.explode(F.array_compact(checks)).alias("v"))
            .select(F.lit(tbl).alias("tbl"), "src_file", "line_no", "v.col", F.col("v.length").cast("int").alias("length"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cancellation_consistency(staged: DataFrame) -> DataFrame:
    """Staged flights whose cancelled flag and cancellation reason disagree."""
    issue = (
        F.when(F.col("CANCELLED") & F.col("CANCELLATION_REASON").isNull(), F.lit("cancelled_without_reason"))
        .when(~F.coalesce(F.col("CANCELLED"), F.lit(False)) & F.col("CANCELLATION_REASON").isNotNull(), F.lit("reason_without_cancel"))
    )
    return staged.select(
        "SourceYear", "FLIGHT_ID", "CANCELLED", "CANCELLATION_REASON", issue.alias("issue")
    ).filter(F.col("issue").isNotNull())


def year_mismatch_rows(staged: DataFrame) -> DataFrame:
    """Staged flights whose flight year differs from their source year."""
    return staged.filter(F.col("YEAR") != F.col("SourceYear")).select(
        "SourceYear", "FLIGHT_ID", "YEAR", "MONTH", "DAY"
    )


def impossible_dates(staged: DataFrame) -> DataFrame:
    """Staged flights whose date parts name no Gregorian calendar date."""
    y, m, d = F.col("YEAR"), F.col("MONTH"), F.col("DAY")
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    month_len = (
        F.when(m == 2, F.when(leap, 29).otherwise(28))
        .when(m.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    bad = ~m.between(1, 12) | ~d.between(1, month_len)
    return staged.filter(bad).select(
        "SourceYear", "FLIGHT_ID", "YEAR", "MONTH", "DAY",
        date_key("YEAR", "MONTH", "DAY").alias("DateKey"),
    )


def route_distance_conflicts(staged: DataFrame) -> DataFrame:
    """Directed routes of airport codes whose staged flights report more than one distance.

    Aggregates (route, distance) pairs first, so a heavy route becomes a
    handful of rows before its per-route group is formed.
    """
    pairs = staged.groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DISTANCE").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_route = pairs.groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").agg(
        F.sum("_n").alias("flights"),
        F.array_sort(F.collect_list("DISTANCE")).alias("distances"),
        F.max_by("DISTANCE", F.when(F.col("DISTANCE").isNotNull(), F.struct(F.col("_n"), -F.col("DISTANCE")))).alias("usual"),
    )
    return per_route.filter(F.size("distances") >= 2).select(
        "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", F.col("flights").cast("bigint"), "distances", "usual"
    )


def list_rename_audit(staged_carriers: DataFrame, staged_airports: DataFrame) -> DataFrame:
    """Codes whose listing in a later year differs from their earliest listing (first year wins)."""
    carriers = staged_carriers.select(
        F.lit("carrier").alias("list"), "SourceYear", "IATA_CODE",
        F.col("AIRLINE").alias("name"), F.struct("AIRLINE").alias("attrs"),
    )
    airports = staged_airports.select(
        F.lit("airport").alias("list"), "SourceYear", "IATA_CODE",
        F.col("AIRPORT").alias("name"), F.struct("AIRPORT", "CITY", "STATE").alias("attrs"),
    )
    out = []
    for df in (carriers, airports):
        first = df.groupBy("list", "IATA_CODE").agg(
            F.min_by(F.struct("SourceYear", "name", "attrs"), "SourceYear").alias("_f")
        )
        out.append(
            df.join(first, ["list", "IATA_CODE"])
            .filter(
                (F.col("SourceYear") != F.col("_f.SourceYear"))
                & ~F.col("attrs").eqNullSafe(F.col("_f.attrs"))
            )
            .select(
                "list", "IATA_CODE", "SourceYear",
                F.col("_f.SourceYear").alias("first_year"),
                F.col("_f.name").alias("kept_name"),
                F.col("name").alias("listed_name"),
            )
        )
    return out[0].unionByName(out[1])


def airport_name_collisions(dim_airport: DataFrame) -> DataFrame:
    """Airport names held by two or more codes, which name-grouped reports merge."""
    named = dim_airport.filter(F.col("Airport").isNotNull())
    return (
        named.groupBy("Airport")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_codes"),
            F.array_sort(F.collect_list("IATA_CODE")).alias("codes"),
            F.array_sort(F.collect_set("State")).alias("states"),
            F.count_distinct("State").alias("_n_states"),
            F.count("State").alias("_n_with_state"),
        )
        .filter(F.col("n_codes") >= 2)
        .select(
            "Airport", "n_codes", "codes", "states",
            ((F.col("_n_states") == 1) & (F.col("_n_with_state") == F.col("n_codes"))).alias("same_state"),
        )
    )


def warehouse_fk_audit(facts: DataFrame, dim_date: DataFrame, dim_airline: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Fact keys with no row in their dimension, with the number of facts using each."""
    specs = (
        ("DateKey", dim_date, "DateKey"),
        ("AirlineKey", dim_airline, "AirlineKey"),
        ("OriginAirportKey", dim_airport, "AirportKey"),
        ("DestAirportKey", dim_airport, "AirportKey"),
    )
    # Aggregate each key first: the audit then joins a few thousand rows.
    parts = []
    for fk, dim, key in specs:
        used = facts.filter(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("facts"))
        parts.append(
            used.join(dim.select(F.col(key).alias(fk)), fk, "left_anti").select(
                F.lit(fk).alias("fk"), F.col(fk).cast("int").alias("key_value"), "facts"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def departure_time_normalisation(classified: DataFrame) -> DataFrame:
    """Per distinct delivered time of the staged lines: the warehouse's time, or why there is none, and the flights."""
    values = classified.filter(F.col("status") == "staged").groupBy(F.col("DEPARTURE_TIME").alias("value")).agg(F.count("*").alias("flights"))
    return values.select("value", warehouse_time("value").alias("DepartureTime"), time_issue("value").alias("issue"), "flights")
