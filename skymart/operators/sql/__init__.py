"""Reference SQL (DuckDB dialect) stating what the jobs return, used to test them.

Each ``<job>.sql`` is the final SELECT of one job; it runs after the shared
CTEs of ``warehouse_prefix.sql``, which stage the raw tables and build the
warehouse.  A first line ``-- line_filter: <predicate>`` restricts the
current flight lines before staging (row caps, excluded ranges).
"""

from __future__ import annotations

from importlib.resources import files

_PREFIX = "warehouse_prefix.sql"
_FILTER = "-- line_filter:"


def _read(name: str) -> str:
    return (files(__package__) / name).read_text(encoding="utf-8")


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != _PREFIX
    )


def reference_sql(name: str) -> str:
    """Complete DuckDB query for job ``name`` over views of the raw tables."""
    tail = _read(f"{name}.sql")
    line_filter = "TRUE"
    first = tail.splitlines()[0] if tail else ""
    if first.startswith(_FILTER):
        line_filter = first[len(_FILTER):].strip()
    return _read(_PREFIX).replace("__LINE_FILTER__", line_filter) + tail
