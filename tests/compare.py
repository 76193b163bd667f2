"""Helpers comparing a Spark job's rows with its reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

RAW_TABLES = ("flight_rows", "carrier_lists", "airport_lists")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_rows(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    """Order-insensitive multiset equality with doubles rounded to 9 places."""
    ca = Counter(tuple(_norm(v) for v in r) for r in a)
    cb = Counter(tuple(_norm(v) for v in r) for r in b)
    if ca == cb:
        return True, ""
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return False, f"{len(a)} vs {len(b)} rows; only first: {only_a}; only second: {only_b}"
