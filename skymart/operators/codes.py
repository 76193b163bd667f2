"""Repairing airport and carrier codes that no list of the source year holds."""

from __future__ import annotations

import uuid
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions.values import present
from skymart.operators.conform import classify
from skymart.operators.ingest import flight_fields
from skymart.operators.staging import with_listing
from skymart.sources.raw import current_lines
from skymart.storage import scratch_path, write_table

MARK = ["AIRLINE", "FLIGHT_NUMBER", "t_DISTANCE"]


def airport_id_crosswalk(flight_raw: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """The airport code behind each five-digit airport id in the flight files.

    Flights with the same airline, flight number and distance as staged ones,
    all on one route, vote for that route's codes.  A code with more than half
    of an id's votes wins.
    """
    fields = flight_fields(current_lines(flight_raw), keep=["FLIGHT_NUMBER"]).withColumn("FLIGHT_NUMBER", present("FLIGHT_NUMBER"))
    parsed = classify(fields).filter(F.col("reject_reason").isNull()).select("SourceYear", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", *MARK)
    listed = (~(F.col("bad_airline") | F.col("bad_origin") | F.col("bad_destination"))).alias("listed")
    # Flights with one mark and one pair of codes all count alike.  Their numbers are stored, as several steps read them.
    store = scratch_path(flight_raw.sparkSession, f"marks-{uuid.uuid4().hex}")
    write_table(with_listing(parsed, carriers, airports).groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", *MARK, listed).agg(F.count("*").alias("n")), store)
    lines = flight_raw.sparkSession.read.parquet(store)
    staged = lines.filter("listed")
    route = F.struct(F.col("ORIGIN_AIRPORT").alias("o"), F.col("DESTINATION_AIRPORT").alias("d"))
    clear = staged.groupBy(*MARK).agg(F.min(route).alias("route"), F.max(route).alias("other")).filter("route = other").drop("other")

    ends = lines.select(F.explode(F.array("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")).alias("airport_id"))
    numeric = F.col("airport_id").rlike("^[0-9]{5}$") & (F.length("airport_id") == 5)
    ids = ends.filter(numeric).distinct().join(airports.select(F.col("IATA_CODE").alias("airport_id")), "airport_id", "left_anti")
    both = lines
    for end in ("ORIGIN_AIRPORT", "DESTINATION_AIRPORT"):
        both = both.join(ids.withColumnRenamed("airport_id", end), end, "left_semi")
    pairs = both.join(clear, MARK)
    vote = [F.struct(F.col(end).alias("airport_id"), F.col(f"route.{code}").alias("code"), "n") for end, code in (("ORIGIN_AIRPORT", "o"), ("DESTINATION_AIRPORT", "d"))]
    votes = pairs.select(F.inline(F.array(*vote))).groupBy("airport_id", "code").agg(F.sum("n").alias("n"))
    best = votes.groupBy("airport_id").agg(F.sum("n").alias("votes"), F.max(F.struct("n", "code")).alias("best"))
    wins = F.col("best.n") * 2 > F.col("votes")
    return ids.join(best, "airport_id", "left").select(
        "airport_id", F.when(wins, F.col("best.code")).alias("IATA_CODE"),
        F.coalesce("votes", F.lit(0)).alias("votes"), F.when(wins, F.col("best.n")).otherwise(0).alias("agreeing"),
    )


def repaired_codes(codes: DataFrame, members: DataFrame, crosswalk: DataFrame | None = None) -> DataFrame:
    """(``code``, ``repaired``) for those ``codes`` that lead to an ``IATA_CODE`` of ``members``.

    Tried in turn: the code as it is; without blanks around it and in upper
    case; and the code that ``crosswalk``, if given, has for it as an ``airport_id``.
    """
    tidy = F.btrim(F.translate("code", ascii_lowercase, ascii_uppercase), F.lit(" \t\r\n"))
    codes = codes.distinct().withColumn("named", F.lit(None).cast("string"))
    if crosswalk is not None:
        named = crosswalk.select(F.col("airport_id").alias("code"), F.col("IATA_CODE").alias("named"))
        codes = codes.drop("named").join(named, "code", "left")
    tried = codes.select("code", F.posexplode(F.array("code", tidy, "named")).alias("turn", "repaired"))
    found = tried.join(members.select(F.col("IATA_CODE").alias("repaired")), "repaired")
    return found.groupBy("code").agg(F.min_by("repaired", "turn").alias("repaired"))
