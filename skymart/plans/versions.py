"""A warehouse whose dimensions keep every version of a code's name.

The plain warehouse keeps the name under which a code was first loaded.  Here
a code gets a new version whenever a source year lists it with other
attributes, and each fact points to the versions of its own source year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymart.operators.numbering import number_rows
from skymart.operators.warehouse import fact_rows
from skymart.storage import write_table


def code_versions(staged: DataFrame, attributes: dict[str, str]) -> DataFrame:
    """One row per version of a code, with ``VersionKey`` and the ``years`` that list it.

    ``attributes`` maps output names to columns of the ``staged`` lists, which
    hold a code once per source year.  Values compare exactly and NULL equals
    NULL.  Years that don't list the code don't end a version.
    """
    by_year = Window.partitionBy("IATA_CODE").orderBy("SourceYear")
    listed = staged.select("SourceYear", "IATA_CODE", F.struct(*[F.col(c).alias(name) for name, c in attributes.items()]).alias("listed"))
    changed = listed.withColumn("changed", ~F.lag("listed").over(by_year).eqNullSafe(F.col("listed")))
    versions = changed.withColumn("version", F.count_if("changed").over(by_year).cast("int")).groupBy("IATA_CODE", "version", "listed").agg(
        F.min("SourceYear").alias("first_year"), F.max("SourceYear").alias("last_year"), F.sort_array(F.collect_list("SourceYear")).alias("years")
    )
    latest = F.max("version").over(Window.partitionBy("IATA_CODE"))
    rows = versions.withColumn("is_current", F.col("version") == latest).select("IATA_CODE", "version", "listed.*", "first_year", "last_year", "is_current", "years")
    return number_rows(rows, "VersionKey", bucket="first_year", order=["IATA_CODE"])


def build_versioned_warehouse(spark: SparkSession, carriers: DataFrame, airports: DataFrame, flights: DataFrame, target: str) -> None:
    """Write ``dim_airline``, ``dim_airport`` and ``fact_flight`` with versions of names into folder ``target``."""
    write_table(code_versions(carriers, {"name": "AIRLINE"}), f"{target}/dim_airline")
    write_table(code_versions(airports, {"name": "AIRPORT", "city": "CITY", "state": "STATE"}), f"{target}/dim_airport")
    facts = fact_rows(flights)
    for code, name, key in (("_airline", "dim_airline", "AirlineVersion"), ("_origin", "dim_airport", "OriginVersion"), ("_dest", "dim_airport", "DestVersion")):
        versions = spark.read.parquet(f"{target}/{name}")
        facts = facts.join(versions.select(F.explode("years").alias("SourceYear"), F.col("IATA_CODE").alias(code), F.col("VersionKey").alias(key)), ["SourceYear", code])
    write_table(facts.drop("_airline", "_origin", "_dest"), f"{target}/fact_flight", partition_by=["SourceYear"])


def version_usage(spark: SparkSession, target: str) -> DataFrame:
    """Every version in both dimensions of ``target`` with its number of facts; an airport counts once per flight."""
    facts = spark.read.parquet(f"{target}/fact_flight")
    ends = F.explode(F.array_distinct(F.array("OriginVersion", "DestVersion")))
    used = {"airline": facts.select(F.col("AirlineVersion").alias("VersionKey")), "airport": facts.select(ends.alias("VersionKey"))}

    def rows(kind: str) -> DataFrame:
        versions = spark.read.parquet(f"{target}/dim_{kind}").join(used[kind].groupBy("VersionKey").agg(F.count("*").alias("facts")), "VersionKey", "left")
        place = [F.col(c) if kind == "airport" else F.lit(None).cast("string").alias(c) for c in ("city", "state")]
        return versions.select(
            F.lit(kind).alias("dimension"), "IATA_CODE", "version", "name", *place, "first_year", "last_year", "is_current", F.coalesce("facts", F.lit(0)).alias("facts")
        )

    return rows("airline").unionByName(rows("airport"))
