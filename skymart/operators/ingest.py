"""Selecting the loader's fields by name and reading missing-value tokens as NULL."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions.values import present
from skymart.schemas import FLIGHT_FIELDS


class MissingColumnsError(ValueError):
    """Raised when required columns are absent; names every missing one."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("missing required columns: " + ", ".join(missing))


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Fail with one error naming every column of ``names`` that ``df`` lacks.

    Names are case-sensitive; extra columns are allowed.
    """
    have = set(df.columns)
    missing = [n for n in names if n not in have]
    if missing:
        raise MissingColumnsError(missing)


def flight_fields(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """The thirteen loader fields of raw flight lines, picked by name.

    Keeps the delivery columns (``source_year`` renamed ``SourceYear``) and
    turns missing-value tokens into NULL; other text is kept exactly as
    delivered.  Field order in the source does not matter and extra fields
    are dropped, except the columns named in ``keep``.
    """
    require_columns(raw, ("src_file", "line_no", "source_year", "received_at", *FLIGHT_FIELDS))
    return raw.select(
        "src_file",
        "line_no",
        "received_at",
        F.col("source_year").alias("SourceYear"),
        *keep,
        *[present(c).alias(c) for c in FLIGHT_FIELDS],
    )
