"""Staging of flight lines: parse, check codes against the year's lists, number.

A current line is staged when it parses and its carrier and both airports are
listed for its source year, compared exactly.  Staged flights are numbered
``FLIGHT_ID`` from 1 within each source year, by file path and then line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.operators.conform import classify, typed_flight_columns
from skymart.operators.ingest import flight_fields
from skymart.operators.joins import bounded_broadcast
from skymart.operators.numbering import number_placed, running_offsets
from skymart.schemas import DATE_PARTS
from skymart.sources.raw import current_lines

# Chunks of lines whose offsets are broadcast: enough for some 30 billion lines.
CHUNK_BROADCAST_ROWS = 1_000_000


def with_listing(lines: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``bad_airline``, ``bad_origin``, ``bad_destination``: code not listed for the year.

    A NULL code counts as not listed.  The staged lists are small stored
    tables, so Spark's planner makes the three lookups broadcast hash joins
    from their size statistics (and shuffle joins beyond its threshold).
    """
    carrier_codes = carriers.select("SourceYear", F.col("IATA_CODE").alias("_code"), F.lit(True).alias("_listed"))
    airport_codes = airports.select("SourceYear", F.col("IATA_CODE").alias("_code"), F.lit(True).alias("_listed"))
    out = lines
    for col, codes, flag in (
        ("AIRLINE", carrier_codes, "bad_airline"),
        ("ORIGIN_AIRPORT", airport_codes, "bad_origin"),
        ("DESTINATION_AIRPORT", airport_codes, "bad_destination"),
    ):
        c = codes.withColumnRenamed("_code", col).withColumnRenamed("_listed", "_hit")
        out = out.join(c, ["SourceYear", col], "left").withColumn(
            flag, F.col("_hit").isNull()
        ).drop("_hit")
    return out


def classified_lines(
    raw: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    head: int | None = None,
    exclude: tuple[str, int, int] | None = None,
) -> DataFrame:
    """Every current flight line with its parse outcome, listing flags and typed values.

    ``head`` keeps only lines with ``line_no`` below it (a per-file row cap
    counted before any filtering); ``exclude`` = (file, start, stop) drops
    that file's positions ``start <= line_no < stop``.  Adds ``status``:
    ``rejected`` (fails a parse rule), ``orphaned`` (parses, unlisted code)
    or ``staged``.
    """
    lines = current_lines(raw, keep_chunk=True)
    if head is not None:
        lines = lines.filter(F.col("line_no") < F.lit(head))
    if exclude is not None:
        path, lo, hi = exclude
        lines = lines.filter(
            ~((F.col("src_file") == F.lit(path)) & F.col("line_no").between(lo, hi - 1))
        )
    delivered = {f"delivered_{f}": F.col(f) for f in DATE_PARTS}
    fields = flight_fields(lines.withColumns(delivered), keep=["line_chunk", *delivered])
    marked = with_listing(classify(fields).drop(*delivered), carriers, airports)
    unlisted = F.col("bad_airline") | F.col("bad_origin") | F.col("bad_destination")
    return marked.withColumn(
        "status",
        F.when(F.col("reject_reason").isNotNull(), F.lit("rejected"))
        .when(unlisted, F.lit("orphaned"))
        .otherwise(F.lit("staged")),
    )


def with_places(classified: DataFrame) -> DataFrame:
    """Add ``place``: how many lines up to this one are staged, within its file's line chunk.

    Current lines come sorted by chunk and position, so this adds neither a
    shuffle nor a sort, and one window task orders a bounded number of rows.
    """
    chunk = Window.partitionBy("SourceYear", "src_file", "line_chunk").orderBy("line_no")
    so_far = chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return classified.withColumn("place", F.count_if(F.col("status") == "staged").over(so_far))


def number_flights(lines: DataFrame) -> DataFrame:
    """Staged flights among classified ``lines`` with their ``place``, numbered by ``FLIGHT_ID``.

    Ids run from 1 within each source year by ``src_file``, then ``line_no``.
    ``lines`` are read three times, so large ones should be stored.
    """
    chunk = ["src_file", "line_chunk"]
    sizes = lines.groupBy("SourceYear", *chunk).agg(F.max("place").alias("_n"))
    staged = lines.filter(F.col("status") == "staged").select(*chunk, "line_no", "place", "SourceYear", *typed_flight_columns())
    offsets = bounded_broadcast(running_offsets(sizes, chunk, by=["SourceYear"]), CHUNK_BROADCAST_ROWS)
    return number_placed(staged, offsets, "FLIGHT_ID", "place").drop("line_chunk")


def stage_flights(
    raw: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    head: int | None = None,
    exclude: tuple[str, int, int] | None = None,
) -> DataFrame:
    """Staged flights with ``FLIGHT_ID`` and the lines' ``src_file`` and ``line_no``."""
    return number_flights(with_places(classified_lines(raw, carriers, airports, head, exclude)))
