"""Dimensions and the four aggregate marts built from the trip fact.

Each mart is one ``groupBy``: Spark aggregates partially on the map side, so
only one small partial row per group and task crosses the shuffle.  That also
absorbs skew from busy zones and hours.  Sums are exact decimals; means are
exact sums over counts rounded once (see ``fareline.functions.exact``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.config import DEFAULT_CONFIG, BuildConfig
from fareline.functions.calendar import (
    day_of_week_name,
    day_of_week_num,
    hour_of,
    is_weekend,
    iso_week,
)
from fareline.functions.exact import mean_2dp, mean_of_2dp_doubles, total_2dp
from fareline.functions.keys import surrogate_key


def date_spine(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from start (inclusive) to end (exclusive), as ``date_day``.

    The sequence is generated inside one row and exploded, so it needs no
    input table and no driver-side list.
    """
    return spark.range(1).select(
        F.explode(
            F.sequence(
                F.lit(start.isoformat()).cast("date"),
                F.date_sub(F.lit(end.isoformat()).cast("date"), 1),
            )
        ).alias("date_day")
    )


def dim_date(spark: SparkSession, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Calendar of the reporting window: one row per day."""
    d = F.col("date_day")
    return date_spine(spark, cfg.window_start_date, cfg.window_end_date).select(
        d,
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day_of_month"),
        day_of_week_num(d).alias("day_of_week_num"),
        day_of_week_name(d).alias("day_of_week_name"),
        iso_week(d).alias("iso_week"),
        is_weekend(d).alias("is_weekend"),
    )


def dim_zone(zones: DataFrame) -> DataFrame:
    """The staged zone lookup with a surrogate ``zone_key`` from ``location_id``."""
    return zones.select(
        surrogate_key(["location_id"]).alias("zone_key"),
        "location_id", "borough", "zone_name", "service_zone",
    )


def trips_by_time(fct: DataFrame) -> DataFrame:
    """Volume, revenue and averages per pickup date and hour."""
    pickup_date = F.to_date("pickup_datetime")
    grouped = fct.groupBy(
        pickup_date.alias("pickup_date"), hour_of("pickup_datetime").alias("pickup_hour")
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        total_2dp("fare_amount_usd").alias("total_fare_usd"),
        total_2dp("total_amount_usd").alias("total_revenue_usd"),
        mean_2dp("trip_distance_miles").alias("avg_trip_distance_miles"),
        mean_2dp("trip_duration_minutes").alias("avg_trip_duration_minutes"),
    )
    d = F.col("pickup_date")
    return grouped.select(
        "pickup_date", "pickup_hour",
        iso_week(d).alias("iso_week"),
        day_of_week_name(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
        "trip_count", "total_fare_usd", "total_revenue_usd",
        "avg_trip_distance_miles", "avg_trip_duration_minutes",
    )


def revenue_by_pickup_zone(fct: DataFrame) -> DataFrame:
    """Trips, revenue, fares and tips per pickup zone (every payment type)."""
    return fct.groupBy(
        "pickup_location_id", "pickup_borough", "pickup_zone_name", "pickup_service_zone"
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        total_2dp("total_amount_usd").alias("total_revenue_usd"),
        total_2dp("fare_amount_usd").alias("total_fare_usd"),
        mean_2dp("fare_amount_usd").alias("avg_fare_usd"),
        total_2dp("tip_amount_usd").alias("total_tips_usd"),
        mean_2dp("total_amount_usd").alias("avg_total_amount_usd"),
    )


def payment_type_behavior(fct: DataFrame) -> DataFrame:
    """Trips, revenue, fares, tips, distance, duration and airport trips per payment type."""
    return fct.groupBy("payment_type", "payment_type_label").agg(
        F.count(F.lit(1)).alias("trip_count"),
        total_2dp("total_amount_usd").alias("total_revenue_usd"),
        mean_2dp("fare_amount_usd").alias("avg_fare_usd"),
        mean_2dp("tip_amount_usd").alias("avg_tip_usd"),
        mean_of_2dp_doubles("tip_pct_of_fare").alias("avg_tip_pct"),
        mean_2dp("trip_distance_miles").alias("avg_trip_distance_miles"),
        mean_2dp("trip_duration_minutes").alias("avg_trip_duration_minutes"),
        F.count_if(F.col("is_airport_trip")).alias("airport_trip_count"),
    )


def observed_tips(fct: DataFrame) -> DataFrame:
    """Fact trips whose tips the meter records (zero tips stay in)."""
    return fct.where(~F.col("is_cash_tip_unobservable"))


def tip_rate_by_time(fct: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tip rate by weekday and hour over observable tips, with a card-only slice."""
    card = F.col("payment_type") == cfg.card_payment_code
    pickup_date = F.to_date("pickup_datetime")
    return observed_tips(fct).groupBy(
        day_of_week_name(pickup_date).alias("day_of_week"),
        day_of_week_num(pickup_date).alias("day_of_week_num"),
        hour_of("pickup_datetime").alias("hour_of_day"),
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        mean_of_2dp_doubles("tip_pct_of_fare").alias("avg_tip_pct"),
        mean_2dp("tip_amount_usd").alias("avg_tip_usd"),
        mean_2dp("fare_amount_usd").alias("avg_fare_usd"),
        F.count_if(card).alias("cc_trip_count"),
        mean_of_2dp_doubles(F.when(card, F.col("tip_pct_of_fare"))).alias("cc_avg_tip_pct"),
    )


TRIPS_BY_TIME_COLUMNS = (
    "pickup_date", "pickup_hour", "iso_week", "day_of_week", "is_weekend", "trip_count",
    "total_fare_usd", "total_revenue_usd", "avg_trip_distance_miles", "avg_trip_duration_minutes",
)
