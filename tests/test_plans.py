"""Plans keep pruning: scans read only the columns a job uses."""

import contextlib
import io
import os
import re

from skymart.plans import jobs


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_route_report_reads_only_its_fact_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    text = plan_text(jobs.route_avg_delay(spark, folder))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    fact_scans = [s for s in schemas if "ArrivalDelay" in s]
    assert fact_scans
    for s in fact_scans:
        cols = {c.split(":")[0] for c in s.split(",")}
        assert cols == {"OriginAirportKey", "DestAirportKey", "ArrivalDelay"}, s


def test_audit_filters_reach_the_scan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    text = plan_text(jobs.invalid_time_rows(spark, folder))
    assert "IsNull(DEPARTURE_TIME)" in text
