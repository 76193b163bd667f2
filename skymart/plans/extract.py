"""Extracts of staged flights: several source years at once, or a fixed-order row limit."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skymart.storage import rows_or_none

def multi_year_extract(spark: SparkSession, flights_path: str, years: Sequence[int]):
    """Staged flights of ``years``; returns (flights, {year: rows}, skipped years).

    Each year's partition is read on its own, so a year that is missing or
    unreadable is skipped without stopping the others.
    """

    def read(*chosen: int) -> DataFrame:
        return spark.read.option("basePath", flights_path).parquet(*[f"{flights_path}/SourceYear={y}" for y in chosen])

    counts = {y: rows_or_none(partial(read, y)) for y in years}
    loaded = {y: n for y, n in counts.items() if n}
    return read(*loaded) if loaded else None, loaded, [y for y in years if y not in loaded]


def year_status(spark: SparkSession, loaded: dict[int, int], skipped: Sequence[int]) -> DataFrame:
    """One row per requested year: 'loaded' with its row count, or 'skipped' with NULL rows."""
    rows = [(y, "loaded", n) for y, n in loaded.items()] + [(y, "skipped", None) for y in skipped]
    return spark.createDataFrame(rows, "SourceYear int, status string, rows bigint")


def limited_extract(staged: DataFrame, n: int | None = None) -> DataFrame:
    """The first ``n`` staged flights in (SourceYear, FLIGHT_ID) order; every flight when ``n`` is None."""
    ordered = staged.orderBy("SourceYear", "FLIGHT_ID")
    return ordered if n is None else ordered.limit(n)
