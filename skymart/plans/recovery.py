"""Loading flights that staging dropped for unlisted codes, once their codes are repaired."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions.values import date_key
from skymart.operators.codes import repaired_codes
from skymart.operators.conform import typed_flight_columns
from skymart.operators.numbering import number_rows
from skymart.operators.warehouse import date_members, fact_rows, new_members, resolve_keys
from skymart.plans.warehouse import LoadSummary, Warehouse, log_run
from skymart.schemas import FACT_COLUMNS
from skymart.storage import scratch_path, table_exists, write_table

RECOVERED = ("FlightID", "src_file", "line_no", "SourceYear", "DateKey", "AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")


def _with_repaired_codes(wh: Warehouse, orphans: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Classified ``orphans`` in staging shape with repaired codes, NULL where nothing fits."""
    lines = orphans.select("src_file", "line_no", "line_chunk", "SourceYear", *typed_flight_columns())
    columns = lines.columns
    ends = lines.select(F.explode(F.array("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")).alias("code"))
    airports = repaired_codes(ends, wh.dim_airport, crosswalk).checkpoint()
    airlines = repaired_codes(lines.select(F.col("AIRLINE").alias("code")), wh.dim_airline)
    for name, repairs in (("AIRLINE", airlines), ("ORIGIN_AIRPORT", airports), ("DESTINATION_AIRPORT", airports)):
        lines = lines.join(repairs.withColumnRenamed("code", name), name, "left").drop(name).withColumnRenamed("repaired", name)
    return lines.select(*columns)


def recover_flights(wh: Warehouse, orphans: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add classified ``orphans`` whose codes can be repaired to the warehouse; returns all that were ever added.

    The warehouse's table ``recovered_flights`` lists them by file and line, so
    that none is added twice.  It is written before the facts: a run that was
    stopped in between is completed by the next one.  Existing keys and facts
    don't change.  ``load_runs`` gets the lines recovered and still dropped.
    """
    spark, path = wh.spark, wh.path("recovered_flights")
    tried = scratch_path(spark, f"recovery-{uuid.uuid4().hex}")
    write_table(_with_repaired_codes(wh, orphans, crosswalk), tried)
    lines = spark.read.parquet(tried)
    whole = F.col("AIRLINE").isNotNull() & F.col("ORIGIN_AIRPORT").isNotNull() & F.col("DESTINATION_AIRPORT").isNotNull()
    found = lines.filter(whole)
    if table_exists(spark, path):
        found = found.join(spark.read.parquet(path), ["src_file", "line_no"], "left_anti")
    start = wh.facts.agg(F.coalesce(F.max("FlightID"), F.lit(0))).first()[0] + 1
    numbered = number_rows(found, "FLIGHT_ID", bucket=["SourceYear", "src_file", "line_chunk"], order=["line_no"], start=start)
    numbered.drop("line_chunk").write.mode("append").parquet(path)

    recovered = spark.read.parquet(path)
    dates = new_members(date_members(recovered, first_year="SourceYear"), wh.dim_date, "DateKey")
    dates.select(*wh.dim_date.columns).coalesce(1).write.mode("append").parquet(wh.path("dim_date"))
    first = recovered.agg(F.min("FLIGHT_ID")).first()[0]
    if first is not None:
        loaded = wh.facts.filter(F.col("FlightID") >= first).select(F.col("FlightID").alias("FLIGHT_ID"))
        facts = resolve_keys(fact_rows(recovered.join(loaded, "FLIGHT_ID", "left_anti")), wh.dim_date, wh.dim_airline, wh.dim_airport)
        rows = facts.filter("resolved").withColumn("FlightID", F.col("FLIGHT_ID")).select(*FACT_COLUMNS)
        rows.write.mode("append").partitionBy("SourceYear").parquet(wh.path("fact_flight"))

    counts = lines.groupBy("SourceYear").agg(F.count_if(whole).alias("recovered"), F.count_if(~whole).alias("still_dropped")).collect()
    log_run(wh, LoadSummary({r["SourceYear"]: {"recovered": r["recovered"], "still_dropped": r["still_dropped"]} for r in counts}, facts_total=wh.facts.count()))
    return recovered.withColumns({"FlightID": F.col("FLIGHT_ID"), "DateKey": date_key("YEAR", "MONTH", "DAY")}).select(*RECOVERED)
