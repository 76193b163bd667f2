"""Predictive models trained on earlier source years and scored on 2023.

- Cancellation rates: Laplace-smoothed cancellation probability per
  (carrier, origin airport, month), a grouped aggregation; unseen groups get
  the overall training rate.
- Arrival delay: a regularised linear regression (Spark ML) on one-hot
  carrier, origin, destination, month, day of month and departure hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAIN_YEARS = (2015, 2022)
SCORE_YEAR = 2023


def flight_features(wh) -> DataFrame:
    """Facts with carrier and airport codes, flight month, day and departure hour."""
    codes = wh.dim_airport.select("AirportKey", "IATA_CODE")
    return (
        wh.facts.join(wh.dim_airline.select("AirlineKey", F.col("IATA_CODE").alias("airline_code")), "AirlineKey")
        .join(codes.select(F.col("AirportKey").alias("OriginAirportKey"), F.col("IATA_CODE").alias("origin_code")), "OriginAirportKey")
        .join(codes.select(F.col("AirportKey").alias("DestAirportKey"), F.col("IATA_CODE").alias("dest_code")), "DestAirportKey")
        .join(wh.dim_date.select("DateKey", F.col("Month").alias("month"), F.col("Day").alias("day")), "DateKey")
        .withColumn("hour", F.substring("DepartureTime", 1, 2).try_cast("int"))
    )


def cancellation_rates(features: DataFrame, train_years: Sequence[int] = TRAIN_YEARS) -> DataFrame:
    """Per (airline_code, origin_code, month) of training facts: flights, cancelled, smoothed p."""
    train = features.filter(F.col("SourceYear").isin(*train_years))
    return train.groupBy("airline_code", "origin_code", "month").agg(
        F.count("*").alias("flights"),
        F.count_if(F.col("CancelledFlag")).alias("cancelled"),
    ).withColumn("p", (F.col("cancelled") + 1) / (F.col("flights") + 2))


def score_cancellations(features: DataFrame, rates: DataFrame, train_years: Sequence[int] = TRAIN_YEARS, year: int = SCORE_YEAR) -> DataFrame:
    """Each fact of ``year`` with its group's p, or the overall training rate for unseen groups."""
    # One aggregated number, read back as a literal.
    p_all = rates.agg(((F.sum("cancelled") + 1) / (F.sum("flights") + 2))).first()[0]
    scored = features.filter(F.col("SourceYear") == year).join(
        rates.select("airline_code", "origin_code", "month", "p"),
        ["airline_code", "origin_code", "month"],
        "left",
    )
    return scored.select(
        "FlightID", "airline_code", "origin_code", "month", F.coalesce("p", F.lit(p_all)).alias("p")
    )


def delay_model(features: DataFrame, train_years: Sequence[int] = TRAIN_YEARS, reg: float = 0.1):
    """Fit the arrival-delay regression on training facts with a known delay; returns the model."""
    cats = ["airline_code", "origin_code", "dest_code", "month", "day", "hour"]
    prepared = features.select(
        *[F.coalesce(F.col(c).cast("string"), F.lit("?")).alias(f"{c}_s") for c in cats],
        "ArrivalDelay", "SourceYear",
    )
    train = prepared.filter(F.col("SourceYear").isin(*train_years) & F.col("ArrivalDelay").isNotNull())
    stages = [
        StringIndexer(inputCols=[f"{c}_s" for c in cats], outputCols=[f"{c}_i" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_v" for c in cats], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(train.withColumn("label", F.col("ArrivalDelay").cast("double")))
    return model, cats


def score_delays(features: DataFrame, model, cats: list[str], year: int = SCORE_YEAR) -> DataFrame:
    """Predicted arrival delay of every fact of ``year``."""
    rows = features.filter(F.col("SourceYear") == year).select(
        "FlightID", "airline_code", "origin_code", "dest_code", "month", "day", "hour", "ArrivalDelay",
        *[F.coalesce(F.col(c).cast("string"), F.lit("?")).alias(f"{c}_s") for c in cats],
    )
    return model.transform(rows).select(
        "FlightID", "airline_code", "origin_code", "dest_code", "month", "day", "hour",
        "ArrivalDelay", F.col("prediction").alias("predicted_arrival_delay"),
    )
