"""Dense sequential row numbers without a single-partition window over the rows.

Rows are numbered within each bucket by a window partitioned on the bucket
(a bucket is bounded: one source file, or a fixed-width range of an existing
id).  Bucket sizes are aggregated to a small table, turned into running
offsets there, and joined back.  The offset table has one row per bucket, so
Spark's adaptive planner broadcasts it when it is small and sort-merges it
otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(
    df: DataFrame,
    name: str,
    bucket: str | Sequence[str],
    order: Sequence[str],
    by: Sequence[str] = (),
    start: int | Column = 1,
) -> DataFrame:
    """Add ``name``: 1-based position (plus ``start - 1``) within ``by``, ordered by ``bucket`` then ``order``.

    ``bucket`` names one or more columns whose groups are bounded in size and
    whose order agrees with the wanted order.
    """
    by = list(by)
    buckets = [bucket] if isinstance(bucket, str) else list(bucket)
    keys = [*by, *buckets]
    ranked = df.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return number_placed(ranked, running_offsets(sizes, buckets, by), name, "_rn", start)


def running_offsets(sizes: DataFrame, buckets: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """For each bucket, ``_off``: the rows in the buckets before it within ``by``; ``sizes`` holds each bucket's ``_n``."""
    spec = Window.partitionBy(*by).orderBy(*buckets) if by else Window.orderBy(*buckets)
    running = spec.rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(*by, *buckets, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off"))


def number_placed(df: DataFrame, offsets: DataFrame, name: str, place: str, start: int | Column = 1) -> DataFrame:
    """Turn ``place``, the 1-based position within a bucket, into the position ``name`` by the buckets' ``offsets``."""
    first = start if isinstance(start, Column) else F.lit(start)
    return (
        df.join(offsets, [c for c in offsets.columns if c != "_off"])
        .withColumn(name, (first.cast("bigint") - 1 + F.col("_off") + F.col(place)).cast("bigint"))
        .drop(place, "_off")
    )


def id_bucket(col: str, width: int = 1 << 20) -> Column:
    """Fixed-width range bucket of a non-negative integer id."""
    return F.floor(F.col(col) / F.lit(width)).cast("bigint")
