"""Value rules: missing tokens, number and flag formats, times, date keys, truncated means."""

import pytest
from pyspark.sql import functions as F

from skymart.functions import values as V
from skymart.operators.conform import classify
from skymart.operators.ingest import MissingColumnsError, flight_fields
from skymart.schemas import FLIGHT_FIELDS, MISSING_TOKENS


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_missing_tokens(spark):
    values = list(MISSING_TOKENS) + [None, " NA", "na", "ABC"]
    out = one_col(spark, values, V.present)
    assert out == [None] * (len(MISSING_TOKENS) + 1) + [" NA", "na", "ABC"]


def test_number_values(spark):
    values = ["-4.0", "1820.0", "12", "+5", "-0", "05", "12.5", " 5", "1e3", "2147483648", "99999999999999999999", "7.", "0000000000000000000007"]
    assert one_col(spark, values, V.to_int) == [-4, 1820, 12, 5, 0, 5, None, None, None, None, None, 7, 7]


def test_flags(spark):
    values = ["0", "1", "0.0", "1.0", "True", "false", "TRUE", "yes", "2", None]
    assert one_col(spark, values, V.to_flag) == [False, True, False, True, True, False, True, None, None, None]


def test_strict_time(spark):
    values = ["08:15:00", "23:59:59", "08:15:00.1234567", "8:15:00", "0815", "08:15", " 08:15:00", "24:00:00", "99:99:99", "12:00:00\n", None]
    assert one_col(spark, values, V.strict_time) == ["08:15:00", "23:59:59"] + [None] * 9


def test_date_key_has_no_calendar_check(spark):
    df = spark.createDataFrame([(2023, 2, 30), (2015, 12, 31), (None, 1, 1)], "y int, m int, d int")
    assert [r[0] for r in df.select(V.date_key("y", "m", "d")).collect()] == [20230230, 20151231, None]


def test_truncated_mean(spark):
    df = spark.createDataFrame([(-7, 2), (7, 2), (5, 0), (None, 0), (-3, 1)], "s bigint, c bigint")
    assert [r[0] for r in df.select(V.truncated_mean("s", "c")).collect()] == [-3, 3, None, None, -3]


def test_parse_reasons(spark):
    def line(**kw):
        base = dict(zip(FLIGHT_FIELDS, ["2023", "1", "5", "XA", "N1", "AAA", "BBB", "100", "1", "1", "08:00:00", "0", None]))
        base.update(kw)
        return ("f.csv", 0, 2023, None, *[base[f] for f in FLIGHT_FIELDS])
    cases = [
        (line(), None),
        (line(MONTH=None), "MONTH:missing"),
        (line(MONTH="13.5"), "MONTH:malformed"),
        (line(DAY="100"), "DAY:out_of_range"),
        (line(DAY="-1"), "DAY:out_of_range"),
        (line(YEAR="x", DAY="100"), "YEAR:malformed"),
        (line(DISTANCE="12a"), "DISTANCE:malformed"),
        (line(ARRIVAL_DELAY="3000000000"), "ARRIVAL_DELAY:out_of_range"),
        (line(CANCELLED="2"), "CANCELLED:malformed"),
        (line(TAIL_NUMBER="N" * 21), "TAIL_NUMBER:too_long"),
        (line(CANCELLATION_REASON="R" * 51), "CANCELLATION_REASON:too_long"),
        (line(DEPARTURE_TIME="garbage"), None),
    ]
    schema = "src_file string, line_no bigint, source_year int, received_at timestamp_ntz, " + ", ".join(f"{c} string" for c in FLIGHT_FIELDS)
    df = spark.createDataFrame([c for c, _ in cases], schema)
    got = [r["reject_reason"] for r in classify(flight_fields(df)).collect()]
    assert got == [want for _, want in cases]


def test_missing_columns_named_together(spark):
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(MissingColumnsError) as err:
        flight_fields(df.withColumnRenamed("x", "YEAR"))
    for name in ("MONTH", "DAY", "CANCELLED", "src_file"):
        assert name in str(err.value)


def test_warehouse_time_keeps_fractions_and_names_faults(spark):
    from skymart.functions.values import time_issue, warehouse_time

    want = {
        "08:15:00": ("08:15:00.0000000", None), "08:15:00.5": ("08:15:00.5000000", None),
        "08:15:00.1234567": ("08:15:00.1234567", None), "08:15:00.12345678": (None, "malformed"),
        "08:15:00.": (None, "malformed"), "24:00:00": (None, "out_of_range"), "23:60:00.5": (None, "out_of_range"),
        " 08:15:00": (None, "malformed"), "08:15:00\n": (None, "malformed"), "815": (None, "malformed"),
        "٠٨:15:00": (None, "malformed"), "": (None, "missing"), " \t": (None, "missing"), " Null ": (None, "missing"), None: (None, "missing"),
    }
    df = spark.createDataFrame([(v,) for v in want], "v string")
    got = df.select("v", warehouse_time("v"), time_issue("v")).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == want
    typed = spark.sql("select timestamp_ntz '2022-01-05 08:15:00.123456' as v union all select null")
    assert {r[0] for r in typed.select(warehouse_time("v")).collect()} == {"08:15:00.1230000", None}


def test_departure_time_normalisation_covers_staged_flights(spark, data_dir):
    from skymart.plans import jobs

    folder = f"{data_dir}/sf0.001"
    rows = jobs.departure_time_normalisation(spark, folder).toPandas()
    staged = jobs.stage_flight_files(spark, folder).toPandas()["DEPARTURE_TIME"].dropna().value_counts()
    assert rows["value"].is_unique and rows["flights"].sum() == jobs.stage_flight_files(spark, folder).count()
    plain = rows[rows["value"].str.len().eq(8) & rows["DepartureTime"].notna()].set_index("value")["flights"]
    assert plain.to_dict() == staged.to_dict()
    assert (rows["DepartureTime"].isna() == rows["issue"].notna()).all()
