"""Staging of the yearly carrier and airport lists.

Each source year's list is read from its current lines.  A line is rejected
when its code is missing or a field is longer than its column; a year that
lists one code on two or more kept lines stages nothing at all, and the code
is reported.  Lists are small and do not grow with the flight data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions.values import present, text_length
from skymart.operators.ingest import require_columns
from skymart.schemas import AIRPORT_FIELDS, AIRPORT_LIMITS, CARRIER_FIELDS, CARRIER_LIMITS
from skymart.sources.raw import current_lines


def list_lines(raw: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Current lines of a raw list with ``fields`` picked by name, missing tokens as NULL."""
    require_columns(raw, ("src_file", "line_no", "source_year", "received_at", *fields))
    return current_lines(raw).select(
        "src_file",
        "line_no",
        F.col("source_year").alias("SourceYear"),
        *[present(c).alias(c) for c in fields],
    )


def list_reject_reason(limits: Mapping[str, int]):
    """First reason a list line is rejected: a missing code or an over-long field."""
    reason = F.when(F.col("IATA_CODE").isNull(), F.lit("IATA_CODE:missing"))
    for col, n in limits.items():
        reason = reason.when(text_length(col) > n, F.lit(f"{col}:too_long"))
    return reason


def stage_list(lines: DataFrame, limits: Mapping[str, int], fields: tuple[str, ...]):
    """Stage list lines; returns (staged, rejects, repeated_codes).

    ``repeated_codes`` holds (SourceYear, IATA_CODE, lines) for codes on two
    or more kept lines; their years stage nothing.
    """
    marked = lines.withColumn("reject_reason", list_reject_reason(limits))
    kept = marked.filter(F.col("reject_reason").isNull())
    rejects = marked.filter(F.col("reject_reason").isNotNull()).select(
        "src_file", "line_no", "SourceYear", "IATA_CODE", "reject_reason"
    )
    repeated = (
        kept.groupBy("SourceYear", "IATA_CODE")
        .agg(F.count("*").alias("lines"))
        .filter(F.col("lines") > 1)
    )
    failed_years = repeated.select("SourceYear").distinct()
    staged = kept.join(F.broadcast(failed_years), "SourceYear", "left_anti").select(
        "SourceYear", *fields
    )
    return staged, rejects, repeated


def stage_carriers(raw: DataFrame):
    """Stage carrier lists: (SourceYear, IATA_CODE, AIRLINE), rejects, repeated codes."""
    return stage_list(list_lines(raw, CARRIER_FIELDS), CARRIER_LIMITS, CARRIER_FIELDS)


def stage_airports(raw: DataFrame):
    """Stage airport lists: (SourceYear, IATA_CODE, AIRPORT, CITY, STATE), rejects, repeated codes."""
    return stage_list(list_lines(raw, AIRPORT_FIELDS), AIRPORT_LIMITS, AIRPORT_FIELDS)


def key_violations(carrier_raw: DataFrame, airport_raw: DataFrame) -> DataFrame:
    """Primary-key audit of the current list lines: missing codes and codes on several lines.

    Length limits do not matter here; codes compare exactly.
    """
    parts = []
    for name, raw in (("carrier", carrier_raw), ("airport", airport_raw)):
        lines = list_lines(raw, ("IATA_CODE",))
        parts.append(
            lines.groupBy("SourceYear", "IATA_CODE")
            .agg(F.count("*").alias("lines"))
            .filter(F.col("IATA_CODE").isNull() | (F.col("lines") > 1))
            .select(F.lit(name).alias("list"), "SourceYear", "IATA_CODE", "lines")
        )
    return parts[0].unionByName(parts[1])
