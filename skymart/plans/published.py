"""The nine standard reports as stored tables, written from a warehouse that any application can open.

    wh = Warehouse(spark, "/shared/warehouse")
    publish_reports(wh, "/shared/reports")

Only the stored warehouse is read, never the delivered files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.operators import reports
from skymart.plans.warehouse import Warehouse
from skymart.storage import write_table

# Report and the number of its leading columns that identify a row.
STANDARD_REPORTS = {
    reports.route_avg_delay: 4,
    reports.airport_role_delay: 3,
    reports.route_total_distance: 2,
    reports.route_cancel_rate: 2,
    reports.airline_monthly_delay: 3,
    reports.airline_monthly_flights: 3,
    reports.airline_monthly_cancel_rate: 3,
    reports.dest_state_cancel_rate: 1,
    reports.daily_cancellations: 1,
}


def publish_reports(wh: Warehouse, target: str) -> None:
    """Write each report, in its own order, as a table named after it in folder ``target``."""
    for report in STANDARD_REPORTS:
        write_table(report(wh), f"{target}/{report.__name__}")


def published_rows(spark: SparkSession, target: str) -> DataFrame:
    """All rows of the reports in ``target`` in one shape: up to four keys as text and two values."""

    def rows(name: str, keys: int) -> DataFrame:
        table = spark.read.parquet(f"{target}/{name}")
        parts = {f"key{i + 1}": (table.columns[:keys], i, "string") for i in range(4)}
        parts |= {f"value{i + 1}": (table.columns[keys:], i, "double") for i in range(2)}
        cells = [(F.col(found[i]) if i < len(found) else F.lit(None)).cast(kind).alias(name) for name, (found, i, kind) in parts.items()]
        return table.select(F.lit(name).alias("report"), *cells)

    return reduce(DataFrame.unionByName, [rows(report.__name__, keys) for report, keys in STANDARD_REPORTS.items()])
