"""Parse rules of staged flights: typed values and the first failing field of a line.

A line parses when its date parts are present, month and day lie in 0 to 99,
number fields are an optional sign, ASCII digits and optionally a point with
zeros, within 32 bits, the cancelled flag is 0, 1, 0.0, 1.0 or true/false in
any case, and the tail number and reason fit their columns.  The departure
time never rejects a line; it is kept only when it is exactly HH:MM:SS.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.functions import values as V
from skymart.schemas import DATE_PARTS, FLIGHT_REJECT_LIMITS, PARSE_ORDER

MISSING = "missing"
OUT_OF_RANGE = "out_of_range"
MALFORMED = "malformed"
TOO_LONG = "too_long"


NUMERIC = ("YEAR", "MONTH", "DAY", "DISTANCE", "ARRIVAL_DELAY", "DEPARTURE_DELAY")


def _number(field: str) -> Column:
    """Value of number text; NULL when absent, malformed or beyond 32 bits."""
    return F.when(F.col(field).rlike(V.NUMBER_PATTERN), F.substring_index(field, ".", 1).try_cast("int"))


def _fails(field: str) -> Column:
    """Whether ``field`` fails its parse rule, given the typed values; NULL counts as no."""
    c = F.col(field)
    if field in DATE_PARTS:
        v = F.col(f"t_{field}")
        return v.isNull() if field == "YEAR" else ~F.coalesce(v.between(0, 99), F.lit(False))
    if field in FLIGHT_REJECT_LIMITS:
        return V.text_length(c) > FLIGHT_REJECT_LIMITS[field]
    return c.isNotNull() & F.col(f"t_{field}").isNull()


def reject_columns(columns: list[str]) -> tuple[Column, Column]:
    """(reason, value) of the first failing field, whose place in reporting order is ``_first``.

    ``reason`` is ``FIELD:kind``; ``value`` is that field's text as delivered,
    which ``delivered_FIELD`` among ``columns`` holds where the field itself
    has a missing-value token turned to NULL.
    """
    first = F.col("_first")
    name = F.get(F.array(*map(F.lit, PARSE_ORDER)), first)
    text = F.get(F.array(*PARSE_ORDER), first)
    value = F.get(F.array(*[f"delivered_{f}" if f"delivered_{f}" in columns else f for f in PARSE_ORDER]), first)
    kind = (
        F.when(text.isNull(), F.lit(MISSING))
        .when(name.isin(*FLIGHT_REJECT_LIMITS), F.lit(TOO_LONG))
        .when((name == "CANCELLED") | ~text.rlike(V.NUMBER_PATTERN), F.lit(MALFORMED))
        .otherwise(F.lit(OUT_OF_RANGE))
    )
    return F.concat_ws(":", name, kind), value


def classify(fields: DataFrame) -> DataFrame:
    """Add ``reject_reason`` / ``reject_value`` and the typed staging values.

    ``fields`` holds the loader fields as text with missing tokens already
    NULL.  The typed values are prefixed ``t_`` and are meaningful only for
    lines without a reject reason.  The delivered fields stay as they are.

    Nearly all lines parse, so a line is only tested for its first failing
    field, and the reason is worked out for lines that have one.  That keeps
    the generated code short enough for the JVM to compile.
    """
    typed = fields.select(
        "*",
        *[_number(f).alias(f"t_{f}") for f in NUMERIC],
        V.to_flag("CANCELLED").alias("t_CANCELLED"),
        V.strict_time("DEPARTURE_TIME").alias("t_DEPARTURE_TIME"),
    )
    typed = typed.withColumn("_first", F.coalesce(*[F.when(_fails(f), F.lit(i)) for i, f in enumerate(PARSE_ORDER)]))
    reason, value = reject_columns(fields.columns)
    rejected = F.col("_first").isNotNull()
    return typed.select("*", F.when(rejected, reason).alias("reject_reason"), F.when(rejected, value).alias("reject_value")).drop("_first")


def typed_flight_columns() -> list[Column]:
    """Staging columns (without ids) from a classified line."""
    return [
        F.col("t_YEAR").alias("YEAR"),
        F.col("t_MONTH").alias("MONTH"),
        F.col("t_DAY").alias("DAY"),
        F.col("AIRLINE"),
        F.col("TAIL_NUMBER"),
        F.col("ORIGIN_AIRPORT"),
        F.col("DESTINATION_AIRPORT"),
        F.col("t_DISTANCE").alias("DISTANCE"),
        F.col("t_ARRIVAL_DELAY").alias("ARRIVAL_DELAY"),
        F.col("t_DEPARTURE_DELAY").alias("DEPARTURE_DELAY"),
        F.col("t_CANCELLED").alias("CANCELLED"),
        F.col("t_DEPARTURE_TIME").alias("DEPARTURE_TIME"),
        F.col("CANCELLATION_REASON"),
    ]
