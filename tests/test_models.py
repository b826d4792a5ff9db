"""Learned estimates beat their simple baselines on held-out March data."""

import pytest
from pyspark.sql import functions as F

from conftest import DATA_DIR
from fareline import jobs
from fareline.plans.tables import TripTables
from fareline.sources.trips import TRIP_KEY

FOLDER = f"{DATA_DIR}/sf0.01"


def ntz(text):
    return F.lit(text).cast("timestamp_ntz")


@pytest.fixture(scope="module")
def fact(spark):
    return TripTables.in_folder(spark, FOLDER).fct.checkpoint()


def test_fare_model_beats_rate_code_median(spark, fact):
    scored = jobs.fare_estimate_model(spark, FOLDER)
    march = fact.where((F.col("pickup_datetime") >= ntz("2026-03-01 00:00:00")) & F.col("fare_amount_usd").isNotNull())
    assert scored.count() == march.where(F.col("pickup_datetime") < ntz("2026-04-01 00:00:00")).count()
    rate = F.coalesce(F.col("rate_code_id"), F.lit(-1)).alias("rate")
    train = fact.where((F.col("pickup_datetime") < ntz("2026-03-01 00:00:00")) & F.col("fare_amount_usd").isNotNull())
    medians = train.groupBy(rate).agg(F.percentile("fare_amount_usd", 0.5).alias("median"))
    j = scored.join(fact.select(*TRIP_KEY, rate), list(TRIP_KEY)).join(medians, "rate", "left")
    model, base = j.agg(
        F.avg(F.abs(F.col("fare_amount_usd") - F.col("predicted_fare_usd"))),
        F.avg(F.abs(F.col("fare_amount_usd") - F.col("median"))),
    ).first()
    assert model <= 0.7 * base


def test_tip_model_beats_hourly_mean(spark, fact):
    scored = jobs.card_tip_pct_model(spark, FOLDER)
    card = fact.where((F.col("payment_type") == 1) & F.col("tip_pct_of_fare").isNotNull())
    means = card.where(F.col("pickup_datetime") < ntz("2026-03-01 00:00:00")).groupBy(F.hour("pickup_datetime").alias("h")).agg(
        F.avg("tip_pct_of_fare").alias("mean"))
    j = scored.withColumn("h", F.hour("pickup_datetime")).join(means, "h", "left")
    model, base = j.agg(
        F.avg(F.abs(F.col("tip_pct_of_fare") - F.col("predicted_tip_pct"))),
        F.avg(F.abs(F.col("tip_pct_of_fare") - F.col("mean"))),
    ).first()
    assert model <= base


def test_anomaly_scores_cover_every_trip_and_flag_multi_day_trips(spark, fact):
    scores = jobs.trip_anomaly_scores(spark, FOLDER)
    assert scores.count() == fact.count()
    long_trips = scores.join(fact.where(F.col("trip_duration_minutes") > 2 * 1440).select(*TRIP_KEY), list(TRIP_KEY))
    assert long_trips.count() > 0
    assert long_trips.where(~F.col("is_anomaly")).count() == 0
