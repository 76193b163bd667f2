"""Each job with reference SQL returns the same rows as that SQL run in DuckDB."""

import os

import pytest

from compare import duck_rows, same_rows, spark_rows
from skymart.operators import sql as refsql
from skymart.plans import jobs


@pytest.mark.parametrize("name", refsql.names())
def test_job_matches_reference_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.01")
    want_cols, want = duck_rows(folder, refsql.reference_sql(name))
    got_cols, got = spark_rows(getattr(jobs, name)(spark, folder))
    assert got_cols == want_cols
    ok, msg = same_rows(got, want)
    assert ok, msg


@pytest.mark.parametrize("name", refsql.names())
def test_odd_tables_match_reference_sql(spark, data_dir, name):
    """The small tables with NULLs, repeated rows and repeated keys."""
    folder = os.path.join(data_dir, "odd")
    want_cols, want = duck_rows(folder, refsql.reference_sql(name))
    got_cols, got = spark_rows(getattr(jobs, name)(spark, folder))
    assert got_cols == want_cols
    ok, msg = same_rows(got, want)
    assert ok, msg
