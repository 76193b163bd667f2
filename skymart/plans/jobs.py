"""Runnable jobs: each takes a Spark session and the folder holding the raw
tables (``flight_rows``, ``carrier_lists``, ``airport_lists`` as Parquet) and
returns a DataFrame.

Staging and the warehouse are built once per input folder and session, into
the session's checkpoint folder, and then shared by every report and audit:
reports read stored tables, as they would in production, instead of
recomputing the load.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.operators import audits, codes, lists, reports
from skymart.operators.staging import classified_lines, number_flights
from skymart.plans.published import publish_reports, published_rows
from skymart.plans.recovery import recover_flights
from skymart.plans.staging import StagingLayout, source_years, stage_lists, stage_sources, store_lines
from skymart.plans.versions import build_versioned_warehouse, version_usage
from skymart.plans.warehouse import Warehouse, build_warehouse as load_warehouse
from skymart.schemas import SOURCE_YEARS, STAGED_FLIGHT_COLUMNS
from skymart.sources.raw import AIRPORT_LISTS, CARRIER_LISTS, FLIGHT_ROWS, read_raw
from skymart.storage import input_state, is_done, mark_done, scratch_path, write_table

_lock = threading.RLock()


def raw_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(flight_rows, carrier_lists, airport_lists) of ``folder``."""
    return (
        read_raw(spark, folder, FLIGHT_ROWS),
        read_raw(spark, folder, CARRIER_LISTS),
        read_raw(spark, folder, AIRPORT_LISTS),
    )


def _build_id(spark: SparkSession, folder: str) -> str:
    """Names the stored build of ``folder``'s input files as they are now."""
    tables = (FLIGHT_ROWS, CARRIER_LISTS, AIRPORT_LISTS)
    return input_state(spark, [f"{folder.rstrip('/')}/{t}.parquet" for t in tables])


def staging(spark: SparkSession, folder: str, variant: str = "all", head=None, exclude=None) -> StagingLayout:
    """The staged tables of ``folder``, staged on first use."""
    root = scratch_path(spark, _build_id(spark, folder), f"staging-{variant}")
    with _lock:
        if not is_done(spark, root):
            stage_sources(spark, *raw_tables(spark, folder), root, head=head, exclude=exclude)
            mark_done(spark, root)
    return StagingLayout(root)


def staged_tables(spark: SparkSession, layout: StagingLayout):
    return (
        spark.read.parquet(layout.carriers),
        spark.read.parquet(layout.airports),
        spark.read.parquet(layout.flights),
    )


def staged_lists(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The staged carriers and airports of ``folder``, staged on first use without its flights."""
    layout = StagingLayout(scratch_path(spark, _build_id(spark, folder), "lists"))
    with _lock:
        if not is_done(spark, layout.root):
            flights, carriers, airports = raw_tables(spark, folder)
            stage_lists(carriers, airports, layout, source_years(flights, carriers, airports))
            mark_done(spark, layout.root)
    return spark.read.parquet(layout.carriers), spark.read.parquet(layout.airports)


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse built from ``folder``'s staged years 2015, 2022, 2023, built on first use."""
    layout = staging(spark, folder)
    root = scratch_path(spark, _build_id(spark, folder), "warehouse")
    with _lock:
        if not is_done(spark, root):
            load_warehouse(spark, *staged_tables(spark, layout), root, SOURCE_YEARS)
            mark_done(spark, root)
    return Warehouse(spark, root)


# ---------------------------------------------------------------- staging


def stage_flight_files(spark: SparkSession, folder: str) -> DataFrame:
    """Staged flights of every source year (parsed, listed codes only, clean times)."""
    flights = spark.read.parquet(staging(spark, folder).flights)
    return flights.select(*STAGED_FLIGHT_COLUMNS)


def stage_carrier_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Staged carrier lists: one row per source year and listed code."""
    return spark.read.parquet(staging(spark, folder).carriers).select("SourceYear", "IATA_CODE", "AIRLINE")


def stage_airport_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Staged airport lists: one row per source year and listed code."""
    return spark.read.parquet(staging(spark, folder).airports).select(
        "SourceYear", "IATA_CODE", "AIRPORT", "CITY", "STATE"
    )


# -------------------------------------------------------------- warehouse


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table of the warehouse loaded from source years 2015, 2022, 2023."""
    return warehouse(spark, folder).facts.select(
        "FlightID", "SourceYear", "DateKey", "AirlineKey", "OriginAirportKey", "DestAirportKey",
        "Distance", "ArrivalDelay", "DepartureDelay", "CancelledFlag", "DepartureTime", "CancelReason",
    )


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension: one row per observed flight date."""
    return warehouse(spark, folder).dim_date.select("DateKey", "Year", "Month", "Day")


def dim_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Airline dimension with stable surrogate keys; first year's name kept."""
    return warehouse(spark, folder).dim_airline.select("AirlineKey", "IATA_CODE", "Airline")


def dim_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Airport dimension with stable surrogate keys; first year's attributes kept."""
    return warehouse(spark, folder).dim_airport.select("AirportKey", "IATA_CODE", "Airport", "City", "State")


# ---------------------------------------------------------------- reports


def route_avg_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean arrival delay per directed route of airport names and states, routes above 50 flights."""
    return reports.route_avg_delay(warehouse(spark, folder))


def airport_role_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delay per airport name, state and role, groups above 50 flights."""
    return reports.airport_role_delay(warehouse(spark, folder))


def route_total_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Total distance per directed route of airport names."""
    return reports.route_total_distance(warehouse(spark, folder))


def route_cancel_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation percentage per directed route of airport names, routes above 50 flights."""
    return reports.route_cancel_rate(warehouse(spark, folder))


def airline_monthly_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delays per airline name, flight year and month."""
    return reports.airline_monthly_delay(warehouse(spark, folder))


def airline_monthly_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per airline name, flight year and month."""
    return reports.airline_monthly_flights(warehouse(spark, folder))


def airline_monthly_cancel_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation percentage per airline name and month, groups above 100 flights."""
    return reports.airline_monthly_cancel_rate(warehouse(spark, folder))


def dest_state_cancel_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation percentage per destination state, states above 50 flights."""
    return reports.dest_state_cancel_rate(warehouse(spark, folder))


def daily_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled flights per day of month, pooled over months and years."""
    return reports.daily_cancellations(warehouse(spark, folder))


def airline_monthly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly flights, cancellations, rate and mean delays per airline name."""
    return reports.airline_monthly_scorecard(warehouse(spark, folder))


def airport_monthly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Departures, arrivals and cancelled departures per airport code and month."""
    return reports.airport_monthly_traffic(warehouse(spark, folder))


def state_pair_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Flights and distance between origin and destination states."""
    return reports.state_pair_flows(warehouse(spark, folder))


def cancel_reason_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled flights per flight month and reason."""
    return reports.cancel_reason_monthly(warehouse(spark, folder))


def departure_hour_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delays by hour of actual departure."""
    return reports.departure_hour_delay(warehouse(spark, folder))


def arrival_delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delays in 15-minute buckets per airline name."""
    return reports.arrival_delay_histogram(warehouse(spark, folder))


def route_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per directed route of codes: flights, cancellations, rate, mean delays, distance."""
    return reports.route_scorecard(warehouse(spark, folder))


def top_routes_per_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Five busiest directed routes of each airline."""
    return reports.top_routes_per_airline(warehouse(spark, folder))


def route_delay_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate arrival-delay quantiles per directed route of codes."""
    return reports.route_delay_quantiles_approx(warehouse(spark, folder))


def route_count_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct routes per airline code and flight year."""
    return reports.route_count_distinct_approx(warehouse(spark, folder))


def carrier_ontime_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of flown flights per airline name and month that arrive on time."""
    return reports.carrier_ontime_share(warehouse(spark, folder))


def airport_departure_bank_load(spark: SparkSession, folder: str) -> DataFrame:
    """Departures per airport code and hour, busiest hours first in rank."""
    return reports.airport_departure_bank_load(warehouse(spark, folder))


def route_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Change of mean arrival delay per directed route between source years."""
    return reports.route_delay_trend(warehouse(spark, folder))


def flight_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Totals at every level of time, airline name and destination state."""
    return reports.flight_cube(warehouse(spark, folder))


def carrier_like_for_like_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean arrival delay per airline code against its rivals' on the same routes and months."""
    return reports.carrier_like_for_like_delay(warehouse(spark, folder))


def airline_route_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Directed routes each airline started or gave up between source years."""
    return reports.airline_route_changes(warehouse(spark, folder))


# ----------------------------------------------------------------- audits


def conform_type_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined flight lines failing a parse rule (read back from the quarantine table)."""
    return spark.read.parquet(staging(spark, folder).path("flight_rejects"))


def orphan_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flight lines dropped for a carrier or airport code not listed that year (stored by staging)."""
    return spark.read.parquet(staging(spark, folder).path("orphans"))


def fk_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Referential audit of flight lines against the same year's lists, from the stored orphans."""
    return audits.fk_violations(spark.read.parquet(staging(spark, folder).path("orphans")))


def quarantine_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per flight file: lines read, rejected, orphaned and staged (stored by staging)."""
    return audits.quarantine_by_file(spark.read.parquet(staging(spark, folder).path("file_counts")))


def invalid_time_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per source year: bad delivered departure times of staged lines, first ten distinct."""
    return spark.read.parquet(staging(spark, folder).path("time_warnings")).select("SourceYear", "bad_count", "first_values")


def invalid_time_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per source year: staged flights without a usable time, first ten ids."""
    return audits.invalid_time_rows(stage_flight_files(spark, folder))


def cancellation_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Staged flights whose cancelled flag and reason disagree."""
    return audits.cancellation_consistency(stage_flight_files(spark, folder))


def year_mismatch_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staged flights whose flight year differs from their source year."""
    return audits.year_mismatch_rows(stage_flight_files(spark, folder))


def impossible_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Staged flights whose date names no calendar date."""
    return audits.impossible_dates(stage_flight_files(spark, folder))


def route_distance_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Directed routes whose staged flights report several distances."""
    return audits.route_distance_conflicts(stage_flight_files(spark, folder))


def duplicate_flight_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Flight lines delivered twice or more within one delivery."""
    return audits.duplicate_flight_rows(raw_tables(spark, folder)[0])


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Flight files delivered more than once, and what the latest delivery changed."""
    return audits.redelivered_files(raw_tables(spark, folder)[0])


def late_file_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Flight file deliveries arriving two weeks or more after their month."""
    return audits.late_file_arrivals(raw_tables(spark, folder)[0])


def string_length_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered text longer than its staging column allows."""
    return audits.string_length_violations(*raw_tables(spark, folder))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and repeated codes in the yearly lists."""
    _, carriers, airports = raw_tables(spark, folder)
    return lists.key_violations(carriers, airports)


def list_rename_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Codes whose listing changes after their first year."""
    return audits.list_rename_audit(stage_carrier_lists(spark, folder), stage_airport_lists(spark, folder))


def airport_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Airport names held by several codes."""
    return audits.airport_name_collisions(warehouse(spark, folder).dim_airport)


def warehouse_fk_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys without a row in their dimension (empty after a correct load)."""
    wh = warehouse(spark, folder)
    return audits.warehouse_fk_audit(wh.facts, wh.dim_date, wh.dim_airline, wh.dim_airport)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counters of staging and warehouse loading per source year."""
    layout = staging(spark, folder)
    wh = warehouse(spark, folder)
    counts = spark.read.parquet(layout.path("line_counts"))
    stage_part = counts.select(
        "SourceYear",
        F.inline(
            F.array(*[
                F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("value"))
                for m in ("lines", "rejected", "orphaned", "staged", "bad_times")
            ])
        ),
    )
    load_part = wh.runs.filter("run = 1 and measure != 'skipped'").drop("run")
    return stage_part.unionByName(load_part)


# ------------------------------------------------------- ingest and extracts


def flight_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered flight lines with the thirteen loader fields picked by name, missing tokens NULL."""
    from skymart.operators.ingest import flight_fields

    return flight_fields(raw_tables(spark, folder)[0])


def _staged_variant(spark: SparkSession, folder: str, head=None, exclude=None) -> DataFrame:
    carriers, airports = staged_lists(spark, folder)
    raw = raw_tables(spark, folder)[0]
    years = sorted(r[0] for r in raw.select("source_year").distinct().collect())
    lines = store_lines(raw, carriers, airports, scratch_path(spark, f"lines-{uuid.uuid4().hex}"), years, head, exclude)
    return number_flights(lines).select(*STAGED_FLIGHT_COLUMNS)


def head_rows(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """Staged flights when each file is capped at its first ``n`` lines before any filtering."""
    return _staged_variant(spark, folder, head=n)


# A known-bad range of line positions in one delivered file, end excluded.
BAD_RANGE = ("flights/2023/07/flights_2023_07_000.csv", 100, 111)


def exclude_row_range(spark: SparkSession, folder: str, bad_range: tuple[str, int, int] = BAD_RANGE) -> DataFrame:
    """Staged flights with a known-bad range of one file's line positions dropped first."""
    return _staged_variant(spark, folder, exclude=bad_range)


def limited_extract(spark: SparkSession, folder: str, n: int | None = 100) -> DataFrame:
    """The first ``n`` staged flights by SourceYear, FLIGHT_ID (all of them when ``n`` is None)."""
    from skymart.plans.extract import limited_extract as extract

    return extract(stage_flight_files(spark, folder), n)


# Requested source years of the multi-year extract; 2019 has no source.
REQUESTED_YEARS = (2015, 2019, 2022, 2023)


def multi_year_extract(spark: SparkSession, folder: str, years=REQUESTED_YEARS) -> DataFrame:
    """Per requested source year: loaded with its staged flight count, or skipped."""
    from skymart.plans.extract import multi_year_extract as extract, year_status

    _, loaded, skipped = extract(spark, staging(spark, folder).flights, years)
    return year_status(spark, loaded, skipped)


# ------------------------------------------------------- warehouse variants


def _variant_warehouse(spark: SparkSession, folder: str, name: str, steps) -> Warehouse:
    """A separate warehouse built by ``steps`` (a list of (years, mode, drop_target))."""
    layout = staging(spark, folder)
    root = scratch_path(spark, _build_id(spark, folder), f"warehouse-{name}")
    with _lock:
        if not is_done(spark, root):
            for years, mode, drop in steps:
                load_warehouse(spark, *staged_tables(spark, layout), root, years, mode=mode, drop_target=drop)
            mark_done(spark, root)
    return Warehouse(spark, root)


def incremental_year_load(spark: SparkSession, folder: str) -> DataFrame:
    """Facts after loading 2015 and 2022, then 2023 alone, into one warehouse."""
    wh = _variant_warehouse(spark, folder, "incremental", [((2015, 2022), "replace", False), ((2023,), "replace", False)])
    return wh.facts.select(*build_warehouse(spark, folder).columns)


def warehouse_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Facts after discarding an existing warehouse's contents and reloading every year."""
    wh = _variant_warehouse(
        spark, folder, "refresh",
        [((2023, 2022), "replace", False), (SOURCE_YEARS, "replace", True)],
    )
    return wh.facts.select(*build_warehouse(spark, folder).columns)


def restated_monthly_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly airline figures that changed when flight files were delivered again."""
    from skymart.plans.restatement import restate

    root = scratch_path(spark, _build_id(spark, folder), f"restated-{uuid.uuid4().hex}")
    return restate(spark, *raw_tables(spark, folder), root, list(SOURCE_YEARS))


def reports_from_stored_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the nine standard reports, from the place where the warehouse is stored and nothing else."""
    stored = warehouse(spark, folder).root
    target = scratch_path(spark, f"reports-{uuid.uuid4().hex}")
    publish_reports(Warehouse(spark.newSession(), stored), target)
    return published_rows(spark, target)


def versioned_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the airlines' and airports' names, with the flights of its years."""
    target = scratch_path(spark, f"versions-{uuid.uuid4().hex}")
    build_versioned_warehouse(spark, *staged_tables(spark, staging(spark, folder)), target)
    return version_usage(spark, target)


def airport_id_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """The airport code behind each numeric airport id in the flight files."""
    carriers, airports = staged_lists(spark, folder)
    return codes.airport_id_crosswalk(read_raw(spark, folder, FLIGHT_ROWS), carriers, airports)


def recovered_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flights dropped for unlisted codes that were repaired and added to a stored warehouse.

    Source years whose lists failed for a repeated code are left out.
    """
    layout = staging(spark, folder)
    failed = spark.read.parquet(layout.path("repeated_codes")).select("SourceYear").distinct()
    lines = spark.read.parquet(layout.path("lines")).filter(F.col("status") == "orphaned")
    wh = _variant_warehouse(spark, folder, "recovered", [(SOURCE_YEARS, "replace", False)])
    with _lock:
        return recover_flights(wh, lines.join(failed, "SourceYear", "left_anti"), airport_id_crosswalk(spark, folder))


def _facts_per_year(wh: Warehouse) -> DataFrame:
    return wh.facts.groupBy("SourceYear").agg(F.count("*").alias("facts"))


def year_reload_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Facts per source year after reloading 2022 in replace mode."""
    wh = _variant_warehouse(spark, folder, "reload-replace", [(SOURCE_YEARS, "replace", False), ((2022,), "replace", False)])
    return _facts_per_year(wh)


def year_reload_append(spark: SparkSession, folder: str) -> DataFrame:
    """Facts per source year after reloading 2022 in append mode (no duplicate check)."""
    wh = _variant_warehouse(spark, folder, "reload-append", [(SOURCE_YEARS, "replace", False), ((2022,), "append", False)])
    return _facts_per_year(wh)


def new_dimension_members(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    """Dimension members first added by the ``year`` load, with their surrogate keys."""
    wh = warehouse(spark, folder)
    y = F.col("SourceYear") == year
    return (
        wh.dim_date.filter(y).select(F.lit("date").alias("dimension"), F.col("DateKey").cast("string").alias("business_key"), F.col("DateKey").alias("new_key"))
        .unionByName(wh.dim_airline.filter(y).select(F.lit("airline").alias("dimension"), F.col("IATA_CODE").alias("business_key"), F.col("AirlineKey").alias("new_key")))
        .unionByName(wh.dim_airport.filter(y).select(F.lit("airport").alias("dimension"), F.col("IATA_CODE").alias("business_key"), F.col("AirportKey").alias("new_key")))
    )


# ------------------------------------------------------------ aircraft


def tail_daily_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Legs, cancelled legs, carriers and distance per tail number and date."""
    from skymart.operators.aircraft import tail_daily_legs as legs

    return legs(stage_flight_files(spark, folder))


def tail_utilisation_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Legs, days flown and distance per tail number and flight month."""
    from skymart.operators.aircraft import tail_utilisation_monthly as monthly

    return monthly(stage_flight_files(spark, folder))


def tail_rotation_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive legs of one aircraft on one day that do not connect."""
    from skymart.operators.aircraft import tail_rotation_breaks as breaks

    return breaks(stage_flight_files(spark, folder))


def late_aircraft_knock_on(spark: SparkSession, folder: str) -> DataFrame:
    """How often an aircraft that arrives late leaves late on its next leg, per carrier and month."""
    from skymart.operators.aircraft import late_aircraft_knock_on as knock_on

    return knock_on(stage_flight_files(spark, folder))


def departure_time_normalisation(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered departure times of staged flights as the warehouse would store them, with the reason where it can't."""
    carriers, airports = staged_lists(spark, folder)
    return audits.departure_time_normalisation(classified_lines(read_raw(spark, folder, FLIGHT_ROWS), carriers, airports))


def distinct_tails_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct aircraft per carrier code and flight month."""
    from skymart.operators.aircraft import distinct_tails_approx as tails

    return tails(stage_flight_files(spark, folder))


# --------------------------------------------------------------- network


def route_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of airports in the flown route network."""
    from skymart.operators import graph

    return graph.connected_components(graph.route_edges(warehouse(spark, folder)))


def airport_hub_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted PageRank of airports over the flight network."""
    from skymart.operators import graph

    return graph.hub_rank(graph.route_edges(warehouse(spark, folder)))


def airport_hop_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest flown legs from the busiest origin to every used airport."""
    from skymart.operators import graph

    wh = warehouse(spark, folder)
    source = graph.busiest_origin(wh).first()["IATA_CODE"]
    return graph.hop_distance(graph.route_edges(wh, flown_only=True), source, graph.used_airports(wh))


# ---------------------------------------------------------------- models


def cancellation_rate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed cancellation probabilities per carrier, origin and month; writes 2023 scores."""
    from skymart.operators import models

    wh = warehouse(spark, folder)
    root = scratch_path(spark, _build_id(spark, folder), "models", "cancellation")
    features = models.flight_features(wh)
    rates = models.cancellation_rates(features)
    write_table(rates, root + "/rates")
    rates = spark.read.parquet(root + "/rates")
    write_table(models.score_cancellations(features, rates), root + "/scores_2023")
    return rates


def delay_regression_model(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival-delay regression trained on 2015 and 2022; predictions for 2023 facts."""
    from skymart.operators import models

    wh = warehouse(spark, folder)
    root = scratch_path(spark, _build_id(spark, folder), "models", "delay")
    features = models.flight_features(wh)
    model, cats = models.delay_model(features)
    write_table(models.score_delays(features, model, cats), root + "/predictions_2023")
    return spark.read.parquet(root + "/predictions_2023")
