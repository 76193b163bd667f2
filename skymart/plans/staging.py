"""Staging job: raw deliveries to staged carriers, airports and flights.

Writes, under one staging folder:

- ``carriers``, ``airports``, ``flights``: staged tables.  Like the other tables
  that a run writes year by year, they are partitioned by ``SourceYear``, and
  only the years of the run are replaced;
- ``list_rejects``, ``repeated_codes``: list lines rejected and codes that
  failed their year;
- ``lines``: every current flight line with its parse outcome, listing flags
  and typed values, from which the other flight tables are made;
- ``quarantine``: those that are not staged; ``flight_rejects`` (lines failing a parse
  rule) and ``orphans`` (lines with a carrier or airport code their year
  does not list, whether or not they parse) are read from it;
- ``file_counts``: per source year and flight file, lines read, rejected,
  orphaned, staged and staged with a bad time; ``line_counts`` sums them per
  source year;
- ``time_warnings``: count and first ten distinct bad delivered times per year.

The flight lines are classified once and stored, so that each later pass reads
only the columns it needs and nothing large is held in memory.  The lists are
written first and re-read, so that the flight job looks up a stored table.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.operators import audits
from skymart.operators.conform import NUMERIC
from skymart.operators.lists import stage_airports, stage_carriers
from skymart.operators.staging import classified_lines, number_flights, with_places
from skymart.schemas import AIRPORT_FIELDS, CARRIER_FIELDS, FLIGHT_FIELDS
from skymart.sources.csv import read_csv
from skymart.storage import empty_years, replace_years, scratch_path, write_table, write_years

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagingLayout:
    """Paths of the staging tables under ``root``."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def carriers(self) -> str:
        return self.path("carriers")

    @property
    def airports(self) -> str:
        return self.path("airports")

    @property
    def flights(self) -> str:
        return self.path("flights")


def source_years(*raw: DataFrame) -> list[int]:
    """The source years that any of the ``raw`` tables holds."""
    return sorted({r[0] for df in raw for r in df.select("source_year").distinct().collect()})


def stage_lists(carrier_raw: DataFrame, airport_raw: DataFrame, layout: StagingLayout, years: list[int]) -> None:
    """Stage both lists of source ``years``; a year repeating a code stages nothing and is reported."""
    carriers, c_rejects, c_repeated = stage_carriers(carrier_raw)
    airports, a_rejects, a_repeated = stage_airports(airport_raw)
    replace_years(carriers, layout.carriers, years)
    replace_years(airports, layout.airports, years)
    rejects = c_rejects.withColumn("list", F.lit("carrier")).unionByName(
        a_rejects.withColumn("list", F.lit("airport"))
    )
    replace_years(rejects, layout.path("list_rejects"), years)
    repeated = c_repeated.withColumn("list", F.lit("carrier")).unionByName(
        a_repeated.withColumn("list", F.lit("airport"))
    )
    replace_years(repeated, layout.path("repeated_codes"), years)


def file_counts(classified: DataFrame) -> DataFrame:
    """Per (SourceYear, src_file): lines, rejected, orphaned, staged and staged lines without a time."""
    s = F.col("status")
    return classified.groupBy("SourceYear", "src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(s == "rejected").alias("rejected"),
        F.count_if(s == "orphaned").alias("orphaned"),
        F.count_if(s == "staged").alias("staged"),
        F.count_if((s == "staged") & F.col("t_DEPARTURE_TIME").isNull()).alias("bad_times"),
    )


COUNTS = ("lines", "rejected", "orphaned", "staged", "bad_times")


def line_counts(per_file: DataFrame) -> DataFrame:
    """Per source year, the sums of the per-file counts."""
    return per_file.groupBy("SourceYear").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS])


QUARANTINE_COLUMNS = (
    "src_file", "line_no", "SourceYear", "reject_reason", "reject_value", "AIRLINE", "ORIGIN_AIRPORT",
    "DESTINATION_AIRPORT", "bad_airline", "bad_origin", "bad_destination",
)


def store_lines(
    flight_raw: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    path: str,
    years: Iterable[int],
    head: int | None = None,
    exclude: tuple[str, int, int] | None = None,
) -> DataFrame:
    """Classify the flight lines of source ``years`` into the table at ``path``; returns the lines of these years from there."""
    lines = with_places(classified_lines(flight_raw, carriers, airports, head, exclude)).drop("received_at", *NUMERIC, "CANCELLED")
    empty_years(lines, path, years)
    # The lines are sorted by year already, so writing a folder per year doesn't sort them again.
    lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("SourceYear").parquet(path)
    return flight_raw.sparkSession.read.schema(lines.schema).parquet(path).filter(F.col("SourceYear").isin(*years))


def stage_sources(
    spark: SparkSession,
    flight_raw: DataFrame,
    carrier_raw: DataFrame,
    airport_raw: DataFrame,
    target: str,
    head: int | None = None,
    exclude: tuple[str, int, int] | None = None,
) -> StagingLayout:
    """Stage lists and flights into ``target``; returns the layout of what was written.

    The run replaces exactly the source years that its inputs hold; other
    years in ``target`` stay, so years can be staged one by one.

    ``head`` caps each file at its first ``head`` lines before any filtering;
    ``exclude`` = (file, start, stop) drops a known-bad range of positions.
    """
    layout = StagingLayout(target.rstrip("/"))
    years = source_years(flight_raw, carrier_raw, airport_raw)
    stage_lists(carrier_raw, airport_raw, layout, years)
    carriers = spark.read.parquet(layout.carriers)
    airports = spark.read.parquet(layout.airports)

    lines = store_lines(flight_raw, carriers, airports, layout.path("lines"), years, head, exclude)
    write_years(number_flights(lines), layout.flights, years)
    replace_years(lines.filter(F.col("status") != "staged").select(*QUARANTINE_COLUMNS), layout.path("quarantine"), years)
    quarantine = spark.read.parquet(layout.path("quarantine"))
    write_table(audits.conform_type_rejects(quarantine), layout.path("flight_rejects"))
    write_table(audits.orphan_flights(quarantine), layout.path("orphans"))
    replace_years(file_counts(lines), layout.path("file_counts"), years)
    write_table(line_counts(spark.read.parquet(layout.path("file_counts"))), layout.path("line_counts"))
    replace_years(audits.invalid_time_values(lines), layout.path("time_warnings"), years)

    for row in spark.read.parquet(layout.path("time_warnings")).orderBy("SourceYear").collect():
        log.warning(
            "source year %s: %d staged lines have an invalid DEPARTURE_TIME; first values: %s",
            row["SourceYear"], row["bad_count"], row["first_values"],
        )
    return layout


def stage_csv_year(spark: SparkSession, flights: str, carriers: str, airports: str, year: int, target: str) -> StagingLayout:
    """Stage source ``year`` from its folders of CSV files into ``target``, where other years stay as they are."""
    folders = {flights: FLIGHT_FIELDS, carriers: CARRIER_FIELDS, airports: AIRPORT_FIELDS}
    raw = [read_csv(spark, path, fields, year, scratch_path(spark, "csv", uuid.uuid4().hex)) for path, fields in folders.items()]
    return stage_sources(spark, *raw, target)
