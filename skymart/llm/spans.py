"""Positions and replacement of all matches of a pattern, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _total(texts: Column) -> Column:
    return F.aggregate(texts, F.lit(0).cast("long"), lambda n, t: n + F.length(t))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Array of (start, end, value) of the leftmost non-overlapping matches.

    Offsets count code points, the end is exclusive, ``value`` is the given
    group.  The text between matches tells where each one starts.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    values = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))

    def span(pair: Column, i: Column) -> Column:
        start = _total(F.slice(gaps, 1, i + 1)) + _total(F.slice(found, 1, i))
        return F.struct(start.alias("start"), (start + F.length(pair["m"])).alias("end"), pair["v"].alias("value"))

    return F.transform(F.arrays_zip(found.alias("m"), values.alias("v")), span)


def replace_matches(text: Column, pattern: str, change: Callable[[Column], Column]) -> Column:
    """``text`` with ``change`` applied to every match of ``pattern``."""
    changed = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), change)
    pairs = F.zip_with(F.split(text, pattern, -1), changed, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    return F.array_join(pairs, "")
