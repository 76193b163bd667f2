"""Dense ids from bucketed numbering equal a global ordered row number."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from skymart.operators.numbering import number_rows


def test_number_rows_matches_global_order(spark):
    rng = random.Random(7)
    rows = [(rng.choice([2015, 2022]), f"f{rng.randint(0, 9)}", rng.randint(0, 500)) for _ in range(3000)]
    rows = list({(y, f, n) for y, f, n in rows})
    df = spark.createDataFrame(rows, "y int, f string, n int")
    got = number_rows(df, "id", bucket="f", order=["n"], by=["y"], start=1)
    want = df.withColumn("id", F.row_number().over(Window.partitionBy("y").orderBy("f", "n")))
    assert sorted(tuple(r) for r in got.select("y", "f", "n", "id").collect()) == sorted(
        tuple(r) for r in want.select("y", "f", "n", F.col("id").cast("bigint")).collect()
    )


def test_number_rows_with_file_and_line_chunk_buckets(spark):
    # Small chunks stand in for the 2^20-line chunks of real files, so that
    # each file spans several buckets.
    rng = random.Random(11)
    rows = list({(rng.choice([2015, 2022]), f"f{rng.randint(0, 4)}", rng.randint(0, 2000)) for _ in range(4000)})
    df = spark.createDataFrame(rows, "y int, f string, n int").withColumn("chunk", (F.col("n") / 64).cast("bigint"))
    got = number_rows(df, "id", bucket=["f", "chunk"], order=["n"], by=["y"], start=5)
    want = df.withColumn("id", F.row_number().over(Window.partitionBy("y").orderBy("f", "n")) + 4)
    assert sorted(tuple(r) for r in got.select("y", "f", "n", "id").collect()) == sorted(
        tuple(r) for r in want.select("y", "f", "n", F.col("id").cast("bigint")).collect()
    )
