"""Streaming jobs over flight deliveries as they land.

The feed is a landing folder to which every delivery of a flight file comes
whole, within one Parquet file of raw lines.  Each micro-batch is reduced with
the operators of the batch jobs and stored beside the earlier ones
(:class:`~skymart.streaming.batches.BatchTables`).  Results are merged from
there by each delivery's own time of receipt, so they depend neither on the
order of arrival nor on how files fall into batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skymart.operators.conform import typed_flight_columns
from skymart.operators.staging import classified_lines
from skymart.streaming.batches import BatchTables

STAGED_STREAM_COLUMNS = (
    "src_file", "line_no", "SourceYear", "YEAR", "MONTH", "DAY", "AIRLINE", "TAIL_NUMBER",
    "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DISTANCE", "ARRIVAL_DELAY", "DEPARTURE_DELAY",
    "CANCELLED", "DEPARTURE_TIME", "CANCELLATION_REASON",
)


def delivery_stream(spark: SparkSession, landing: str, files_per_trigger: int = 8) -> DataFrame:
    """Raw flight lines of the delivery files in ``landing``, read as a stream."""
    schema = spark.read.parquet(landing).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


def start_staging_stream(
    stream: DataFrame, carriers: DataFrame, airports: DataFrame, tables: BatchTables, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Stage the delivered lines by the given staged lists, and count them per file, carrier code and month."""

    def split(batch: DataFrame, written: Callable[[str], DataFrame]) -> Iterator[tuple[str, DataFrame]]:
        lines = classified_lines(batch, carriers, airports).filter(F.col("status") == "staged")
        staged = lines.select("src_file", "line_no", "SourceYear", *typed_flight_columns()).select(*STAGED_STREAM_COLUMNS)
        yield "flights", staged
        yield "monthly", written("flights").groupBy("src_file", "AIRLINE", "YEAR", "MONTH").agg(F.count("*").alias("flights"))
        yield "deliveries", batch.groupBy("src_file").agg(F.max("received_at").alias("received_at"))

    return tables.start(stream, split, checkpoint, available_now)


def staged_lines(tables: BatchTables) -> DataFrame:
    """Lines staged so far from each file's latest delivery, identified by file and line."""
    return tables.latest("flights").select(*STAGED_STREAM_COLUMNS)


def airline_monthly_flights(tables: BatchTables) -> DataFrame:
    """Staged flights per carrier code and flight month, summed over the counts per file."""
    return tables.latest("monthly").groupBy("AIRLINE", "YEAR", "MONTH").agg(F.sum("flights").alias("flights"))


def start_hourly_volume_stream(stream: DataFrame, tables: BatchTables, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count the delivered lines per hour of receipt and file."""

    def split(batch: DataFrame, written: Callable[[str], DataFrame]) -> Iterator[tuple[str, DataFrame]]:
        counts = batch.groupBy(F.window("received_at", "1 hour").alias("hour"), "src_file").agg(F.count("*").alias("lines"))
        yield "hourly", counts.select(F.col("hour.start").alias("window_start"), F.col("hour.end").alias("window_end"), "src_file", "lines")

    return tables.start(stream.select("src_file", "received_at"), split, checkpoint, available_now)


def hourly_volume(tables: BatchTables) -> DataFrame:
    """Rows and distinct files received per one-hour window."""
    per_file = tables.read("hourly").groupBy("window_start", "window_end", "src_file").agg(F.sum("lines").alias("lines"))
    return per_file.groupBy("window_start", "window_end").agg(F.sum("lines").alias("lines"), F.count("*").alias("files"))


def start_daily_counts_stream(
    stream: DataFrame, tables: BatchTables, checkpoint: str, days_allowed: int = 45, available_now: bool = True
) -> StreamingQuery:
    """Count each delivery's lines per flight date, dropping those received over ``days_allowed`` days after it.

    Lines without a valid date are left out.  The limit is held against the
    time at which a line itself was received: a limit that follows the latest
    date seen, as Spark's own watermark does, would drop other lines whenever
    files fall into other batches, and would keep back the last days for ever.
    """
    date = F.try_make_timestamp_ntz(*[F.col(c).try_cast("int") for c in ("YEAR", "MONTH", "DAY")], *[F.lit(0)] * 3)

    def split(batch: DataFrame, written: Callable[[str], DataFrame]) -> Iterator[tuple[str, DataFrame]]:
        last_day = F.date_add("flight_date", days_allowed)
        lines = batch.select("src_file", "received_at", "line_no", date.cast("date").alias("flight_date")).withColumn("last_day", last_day)
        on_time = lines.filter(F.col("received_at").cast("date") <= F.col("last_day"))
        # A line that came twice sets the same bit twice, so the lines themselves are not shuffled.
        part = on_time.groupBy("src_file", "received_at", "flight_date", "last_day", F.bitmap_bucket_number("line_no").alias("part"))
        distinct = part.agg(F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("line_no"))).alias("lines"))
        yield "daily", distinct.groupBy("src_file", "received_at", "flight_date", "last_day").agg(F.sum("lines").alias("flights"))
        yield "deliveries", batch.select("src_file", "received_at").distinct()

    # A batch is read with all columns of its stream, for each of its tables.
    needed = stream.select("src_file", "received_at", "line_no", "YEAR", "MONTH", "DAY")
    return tables.start(needed, split, checkpoint, available_now)


def daily_flights(tables: BatchTables) -> DataFrame:
    """Flights per flight date, each file's taken from its latest delivery that was on time for that date."""
    counts = tables.read("daily").drop("batch").distinct()
    deliveries = tables.read("deliveries").select("src_file", F.col("received_at").alias("other")).distinct()
    in_time = F.col("other").cast("date") <= F.col("last_day")
    newest = counts.join(deliveries, "src_file").filter(in_time).groupBy("src_file", "received_at", "flight_date", "flights").agg(F.max("other").alias("newest"))
    return newest.filter("received_at = newest").groupBy("flight_date").agg(F.sum("flights").alias("flights"))
