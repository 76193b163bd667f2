"""Raw delivery tables: one row per delivered line of a flight file or yearly list.

Every raw table carries ``src_file``, ``line_no``, ``source_year`` and
``received_at``.  A file may be delivered more than once; the latest delivery
replaces the earlier ones, and a line repeated within one delivery counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymart.operators.joins import bounded_broadcast

FLIGHT_ROWS = "flight_rows"
CARRIER_LISTS = "carrier_lists"
AIRPORT_LISTS = "airport_lists"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Far above the number of delivered files of any source; beyond it the
# latest-delivery lookup becomes a shuffle join.
FILE_BROADCAST_ROWS = 2_000_000


# Positions of one file are grouped in chunks of this many lines wherever a
# file's lines are processed together in order, so that large files spread
# evenly over many tasks.
LINE_CHUNK = 1 << 15


# Lines that one task sorts at most, as long as chunks spread evenly.
LINES_PER_TASK = 1 << 20


def line_chunk() -> Column:
    """The chunk of consecutive ``line_no`` positions a line belongs to."""
    return F.expr(f"CAST(line_no DIV {LINE_CHUNK} AS BIGINT)")


def _by_chunk(lines: DataFrame, number: int) -> DataFrame:
    """Deal ``number`` ``lines`` with a ``line_chunk`` out by chunk, into more partitions than usual if there are very many."""
    keys = ["source_year", "src_file", "line_chunk"]
    parts = number // LINES_PER_TASK
    if parts <= int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return lines.repartition(*keys)
    return lines.repartition(parts, *keys)


def current_lines(raw: DataFrame, keep_chunk: bool = False) -> DataFrame:
    """Each file's latest delivery, each line once.

    The latest ``received_at`` per file is a small aggregate (one row per
    file), broadcast behind a row-count check into a semi-join, so the lines
    are not shuffled for it.  Rows repeated within a delivery are identical
    in every column, so they share file and position: the lines are shuffled
    once by (source year, file, line chunk) and sorted by position, where
    copies are neighbours.  A hash stands for the whole row, so that columns
    nobody reads are not shuffled.  ``keep_chunk`` keeps the ``line_chunk``
    column, and with it that order, for a later per-file numbering that can
    reuse it without another shuffle or sort.
    """
    latest = raw.groupBy("src_file").agg(F.max("received_at").alias("received_at"))
    latest = bounded_broadcast(latest, FILE_BROADCAST_ROWS)
    # NULLs leave a hash unchanged, so their places are hashed too.
    whole_row = F.xxhash64(*raw.columns, *[F.isnull(c) for c in raw.columns])
    in_order = Window.partitionBy("source_year", "src_file", "line_chunk").orderBy("line_no", "_row")
    row = F.struct("line_no", "_row")
    latest_lines = raw.withColumn("_row", whole_row).join(latest, ["src_file", "received_at"], "left_semi")
    lines = (
        _by_chunk(latest_lines.withColumn("line_chunk", line_chunk()), raw.count())
        .withColumn("_copy", F.lag(row).over(in_order).eqNullSafe(row))
        .filter(~F.col("_copy"))
        .drop("_row", "_copy")
    )
    return lines if keep_chunk else lines.drop("line_chunk")


def first_deliveries(raw: DataFrame) -> DataFrame:
    """The lines of each file's earliest delivery, found without shuffling them."""
    first = raw.groupBy("src_file").agg(F.min("received_at").alias("received_at"))
    return raw.join(bounded_broadcast(first, FILE_BROADCAST_ROWS), ["src_file", "received_at"], "left_semi")


def redelivered_years(raw: DataFrame) -> set[int]:
    """Source years with a file that was delivered more than once."""
    files = raw.groupBy("source_year", "src_file").agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    return {r[0] for r in files.filter("first < last").select("source_year").distinct().collect()}


def deliveries(raw: DataFrame) -> DataFrame:
    """One row per delivery (src_file, received_at) with its distinct line count."""
    return raw.groupBy("src_file", "source_year", "received_at").agg(
        F.count_distinct("line_no").alias("lines")
    )
