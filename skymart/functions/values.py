"""Column expressions for the loader's value rules.

All rules are built-in Spark expressions, so they run inside whole-stage
codegen.  The session may run with ANSI mode on, so every conversion goes
through ``try_cast`` and every division guards its divisor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skymart.schemas import MISSING_TOKENS

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# Optional sign, ASCII digits, optionally a point followed only by zeros.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0*)?\z"
# Staging departure time: exactly HH:MM:SS in range (length checked apart,
# because a Java '$' also matches before a final line break).
STRICT_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# Warehouse departure time: as above, with up to seven fraction digits; its form alone; no time at all.
TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,7})?\z"
TIME_FORM_PATTERN = r"\A[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,7})?\z"
NO_TIME_PATTERN = r"(?iU)\A\s*(null)?\s*\z"
# Flag spellings accepted besides true/false in any case.
FLAG_TRUE = ("1", "1.0")
FLAG_FALSE = ("0", "0.0")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str) -> Column:
    """The value, or NULL when it is NULL or one of the missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def is_number_text(c: Column | str) -> Column:
    """True when present text is a number in the loader's format (NULL stays NULL)."""
    return _col(c).rlike(NUMBER_PATTERN)


def number_value(c: Column | str) -> Column:
    """Integer value of number text as a long; NULL when absent, malformed or beyond 64 bits."""
    c = _col(c)
    digits = F.regexp_replace(c, r"\.0*$", "")
    return F.when(c.rlike(NUMBER_PATTERN), digits.try_cast("bigint"))


def number_in_int_range(c: Column | str) -> Column:
    """True when number text fits 32 bits."""
    v = number_value(c)
    return v.isNotNull() & v.between(INT_MIN, INT_MAX)


def to_int(c: Column | str) -> Column:
    """Number text as a 32-bit integer; NULL when absent or not convertible."""
    v = number_value(c)
    return F.when(v.between(INT_MIN, INT_MAX), v.cast("int"))


def is_flag_text(c: Column | str) -> Column:
    c = _col(c)
    return c.isin(*FLAG_TRUE, *FLAG_FALSE) | F.lower(c).isin("true", "false")


def to_flag(c: Column | str) -> Column:
    """Flag text as a boolean; NULL when absent or not a flag."""
    c = F.lower(_col(c))
    return F.when(c.isin(*FLAG_TRUE, "true"), F.lit(True)).when(c.isin(*FLAG_FALSE, "false"), F.lit(False))


def text_length(c: Column | str) -> Column:
    """Length in Unicode characters."""
    return F.char_length(_col(c))


def strict_time(c: Column | str) -> Column:
    """The time text if it is exactly HH:MM:SS in range, else NULL."""
    c = _col(c)
    return F.when(c.rlike(STRICT_TIME_PATTERN) & (F.length(c) == 8), c)


def _time_text(c: Column) -> Column:
    """Text as it is; of a time or timestamp, the time of day cut to milliseconds."""
    text = c.cast("string")
    return F.when(F.typeof(c) == "string", text).otherwise(F.regexp_extract(text, r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?", 0))


def warehouse_time(c: Column | str) -> Column:
    """HH:MM:SS time of day, with its fraction filled up to seven digits; NULL for anything else.

    Takes text with up to seven fraction digits, and columns of a time type.
    """
    text = _time_text(_col(c))
    fraction = F.rpad(F.substring(text, 10, 7), 7, "0")
    return F.when(text.rlike(TIME_PATTERN), F.concat(F.substring(text, 1, 8), F.lit("."), fraction))


def time_issue(c: Column | str) -> Column:
    """Why ``warehouse_time`` gives NULL: missing, out_of_range or malformed; NULL for a good time."""
    text = _time_text(_col(c))
    return (
        F.when(text.isNull() | text.rlike(NO_TIME_PATTERN), F.lit("missing"))
        .when(text.rlike(TIME_PATTERN), F.lit(None))
        .when(text.rlike(TIME_FORM_PATTERN), F.lit("out_of_range"))
        .otherwise(F.lit("malformed"))
    )


def date_key(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """YYYYMMDD integer with no calendar check; NULL when it does not fit 32 bits."""
    k = (
        _col(year).cast("bigint") * 10000
        + _col(month).cast("bigint") * 100
        + _col(day).cast("bigint")
    )
    return F.when(k.between(INT_MIN, INT_MAX), k.cast("int"))


def truncated_mean(total: str, count: str) -> Column:
    """Integer mean of two aggregated columns, truncated toward zero (-3.5 gives -3).

    Long division in the JVM truncates toward zero, as SQL's integer AVG does;
    NULL when the count is zero.
    """
    return F.expr(f"CAST(`{total}` DIV NULLIF(`{count}`, 0) AS INT)")


def percent(part: Column, whole: Column) -> Column:
    """100.0 * part / whole as a double, multiplying as an integer first."""
    return (part.cast("bigint") * 100).cast("double") / whole.cast("double")
