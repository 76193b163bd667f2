"""Held-out accuracy of the models: trained on 2015 and 2022, scored on 2023."""

import math
import os

from pyspark.sql import functions as F

from skymart.operators import models
from skymart.plans import jobs


def rmse(df, pred):
    return math.sqrt(
        df.filter(F.col("ArrivalDelay").isNotNull())
        .agg(F.avg((F.col("ArrivalDelay") - pred) ** 2))
        .first()[0]
    )


def test_delay_model_learns_a_carrier_effect(spark):
    # Made-up flights: carrier A arrives 10 minutes late, carrier B 40, with a
    # small hour pattern on top; one row has no known delay.
    rows = []
    fid = 0
    for year in (2015, 2022, 2023):
        for carrier, base in (("A", 10), ("B", 40)):
            for hour in range(6, 22):
                for day in (1, 2, 3):
                    fid += 1
                    rows.append((fid, year, carrier, "XXA", "XXB", 1, day, f"{hour:02d}:00:00", base + hour % 3))
    rows.append((fid + 1, 2023, "A", "XXA", "XXB", 1, 1, None, None))
    features = spark.createDataFrame(
        rows,
        "FlightID long, SourceYear int, airline_code string, origin_code string, dest_code string, "
        "month int, day int, DepartureTime string, ArrivalDelay int",
    ).withColumn("hour", F.substring("DepartureTime", 1, 2).try_cast("int"))
    model, cats = models.delay_model(features, reg=0.01)
    scored = models.score_delays(features, model, cats)
    assert scored.count() == 2 * 16 * 3 + 1
    train_mean = features.filter(F.col("SourceYear") < 2023).agg(F.avg("ArrivalDelay")).first()[0]
    assert rmse(scored, F.col("predicted_arrival_delay")) < 2.0
    assert rmse(scored, F.lit(train_mean)) > 14.0


def test_delay_model_on_sample_is_no_worse_than_the_mean(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scored = jobs.delay_regression_model(spark, folder)
    facts = jobs.build_warehouse(spark, folder)
    assert scored.count() == facts.filter(F.col("SourceYear") == 2023).count()
    train_mean = (
        facts.filter(F.col("SourceYear").isin(2015, 2022)).agg(F.avg("ArrivalDelay")).first()[0]
    )
    assert rmse(scored, F.col("predicted_arrival_delay")) <= 1.05 * rmse(scored, F.lit(train_mean))


def test_cancellation_scores_are_probabilities(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rates = jobs.cancellation_rate_model(spark, folder)
    bad = rates.filter((F.col("p") <= 0) | (F.col("p") >= 1) | (F.col("cancelled") > F.col("flights")))
    assert bad.count() == 0
