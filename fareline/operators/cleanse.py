"""Cleansing: the reporting window, validity rules and plausibility flags.

All rules are plain column predicates, so Catalyst pushes the window bounds
into the Parquet scan (as TIMESTAMP_NTZ literals) and the rest run inside
whole-stage code generation.  Nothing here shuffles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.config import DEFAULT_CONFIG, BuildConfig


def _ntz(ts) -> Column:
    # Built from text so the literal never passes through the session time zone.
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def _money(v: str) -> Column:
    return F.lit(Decimal(v))


def in_window(ts: Column, cfg: BuildConfig = DEFAULT_CONFIG) -> Column:
    """ts in [start, end); null when ts is null."""
    return (ts >= _ntz(cfg.window_start)) & (ts < _ntz(cfg.window_end))


def in_window_condition(cfg: BuildConfig = DEFAULT_CONFIG) -> Column:
    """Both pickup and dropoff inside the window; never null."""
    return F.coalesce(
        in_window(F.col("pickup_datetime"), cfg) & in_window(F.col("dropoff_datetime"), cfg),
        F.lit(False),
    )


def distance_ok(cfg: BuildConfig = DEFAULT_CONFIG) -> Column:
    return F.coalesce(F.col("trip_distance_miles") >= 0, F.lit(False))


def fare_ok(cfg: BuildConfig = DEFAULT_CONFIG) -> Column:
    return F.coalesce(F.col("fare_amount_usd") >= _money(cfg.fare_floor), F.lit(False))


def time_order_ok() -> Column:
    return F.coalesce(F.col("pickup_datetime") < F.col("dropoff_datetime"), F.lit(False))


def valid_condition(cfg: BuildConfig = DEFAULT_CONFIG) -> Column:
    """Distance >= 0, fare >= floor and pickup < dropoff; a null fails."""
    return distance_ok(cfg) & fare_ok(cfg) & time_order_ok()


def cleansed_condition(cfg: BuildConfig = DEFAULT_CONFIG) -> Column:
    """True when a record passes every cleansing rule; never null."""
    return in_window_condition(cfg) & valid_condition(cfg)


def cleansed_predicate(cfg: BuildConfig = DEFAULT_CONFIG) -> Column:
    """The cleansing rules as a plain conjunction for ``where``.

    A null comparison filters the row out just as false does, and leaving the
    comparisons bare lets Catalyst push the time and amount bounds into the scan.
    """
    p, d = F.col("pickup_datetime"), F.col("dropoff_datetime")
    return (
        in_window(p, cfg) & in_window(d, cfg)
        & (F.col("trip_distance_miles") >= 0)
        & (F.col("fare_amount_usd") >= _money(cfg.fare_floor))
        & (p < d)
    )


def filter_time_window(staged: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep records whose pickup and dropoff both fall inside the reporting window."""
    p, d = F.col("pickup_datetime"), F.col("dropoff_datetime")
    return staged.where(in_window(p, cfg) & in_window(d, cfg))


def filter_valid_trips(staged: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep records that pass the distance, fare-floor and time-order rules."""
    return staged.where(
        (F.col("trip_distance_miles") >= 0)
        & (F.col("fare_amount_usd") >= _money(cfg.fare_floor))
        & (F.col("pickup_datetime") < F.col("dropoff_datetime"))
    )


def distance_out_of_bounds(cfg: BuildConfig = DEFAULT_CONFIG) -> Column:
    d = F.col("trip_distance_miles")
    b = cfg.bounds
    return F.coalesce((d < _money(b.distance_min)) | (d > _money(b.distance_max)), F.lit(False))


def fare_out_of_bounds(cfg: BuildConfig = DEFAULT_CONFIG) -> Column:
    f = F.col("fare_amount_usd")
    b = cfg.bounds
    return F.coalesce((f < _money(b.fare_min)) | (f > _money(b.fare_max)), F.lit(False))


def passengers_out_of_bounds(cfg: BuildConfig = DEFAULT_CONFIG) -> Column:
    p = F.col("passenger_count")
    b = cfg.bounds
    return F.coalesce((p < b.passengers_min) | (p > b.passengers_max), F.lit(False))


def suspect_condition(cfg: BuildConfig = DEFAULT_CONFIG) -> Column:
    return distance_out_of_bounds(cfg) | fare_out_of_bounds(cfg) | passengers_out_of_bounds(cfg)


def trips_cleansed(staged: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """In-window, valid records with ``is_suspect_row``; duplicates are kept."""
    return staged.where(cleansed_predicate(cfg)).withColumn("is_suspect_row", suspect_condition(cfg))


def suspect_trips(cleansed: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Suspect cleansed records with the bound each one breaks."""
    return cleansed.where(F.col("is_suspect_row")).select(
        "vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
        "dropoff_location_id", "source_filename", "passenger_count", "trip_distance_miles",
        "fare_amount_usd",
        distance_out_of_bounds(cfg).alias("distance_out_of_bounds"),
        fare_out_of_bounds(cfg).alias("fare_out_of_bounds"),
        passengers_out_of_bounds(cfg).alias("passengers_out_of_bounds"),
    )


# Rejection reasons, in the order the rules are applied.
REJECT_REASONS = ("outside_window", "bad_distance", "fare_below_floor", "dropoff_not_after_pickup")


def rejection_reason(cfg: BuildConfig = DEFAULT_CONFIG) -> Column:
    """The first cleansing rule a record fails, or null when it passes them all."""
    return (
        F.when(~in_window_condition(cfg), F.lit("outside_window"))
        .when(~distance_ok(cfg), F.lit("bad_distance"))
        .when(~fare_ok(cfg), F.lit("fare_below_floor"))
        .when(~time_order_ok(), F.lit("dropoff_not_after_pickup"))
    )


def rejected_trip_rows(staged: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Staged records that cleansing drops, each with the first rule it fails."""
    return staged.where(~cleansed_condition(cfg)).withColumn("reason", rejection_reason(cfg))


def cleansing_drop_rate(staged: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Staged and cleansed counts in one pass over the staged records."""
    return staged.agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(cleansed_condition(cfg)).alias("cleansed_rows"),
    ).select(
        "staged_rows",
        "cleansed_rows",
        (F.col("staged_rows") - F.col("cleansed_rows")).alias("dropped_rows"),
        F.when(
            F.col("staged_rows") > 0,
            (F.col("staged_rows") - F.col("cleansed_rows")) * 100.0 / F.col("staged_rows"),
        ).alias("dropped_pct"),
    )
