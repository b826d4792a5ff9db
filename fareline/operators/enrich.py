"""Enrichment: lookup labels and per-trip derived measures.

The zone lookup is joined twice (pickup and dropoff roles), the payment and
rate code lists once each.  All four lookups are tiny and fixed, so each is
broadcast after a row-count check and the trip side never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.config import DEFAULT_CONFIG, BuildConfig
from fareline.functions.calendar import minute_boundaries_crossed
from fareline.functions.exact import cents, rounded_quotient_small
from fareline.operators.joins import lookup_join, sized_broadcast
from fareline.sources.trips import MONEY_COLUMNS, TRIP_KEY

ENRICHED_COLUMNS: tuple[str, ...] = (
    "trip_surrogate_id", "vendor_id", "pickup_datetime", "dropoff_datetime",
    "passenger_count", "trip_distance_miles", "rate_code_id", "rate_code_label",
    "store_and_fwd_flag", "pickup_location_id", "pickup_borough", "pickup_zone_name",
    "pickup_service_zone", "dropoff_location_id", "dropoff_borough", "dropoff_zone_name",
    "dropoff_service_zone", "payment_type", "payment_type_label", *MONEY_COLUMNS,
    "source_filename", "is_suspect_row", "trip_duration_minutes", "average_speed_mph",
    "tip_pct_of_fare", "is_airport_trip", "is_cash_tip_unobservable",
)

FACT_COLUMNS: tuple[str, ...] = tuple(
    c for c in ENRICHED_COLUMNS if c not in ("source_filename", "is_suspect_row")
)


def trip_duration_minutes() -> Column:
    return minute_boundaries_crossed("pickup_datetime", "dropoff_datetime")


def average_speed_mph(duration: Column | None = None) -> Column:
    """distance * 60 / minutes, rounded half away from zero to 2 places, as double.

    Null unless the duration is above 0 and the distance is known.
    """
    m = trip_duration_minutes() if duration is None else duration
    # Distances are decimal(10,2): at most 1e10 hundredths, so the products stay
    # far below 2**53 and the fast exact quotient applies.
    hundredths = rounded_quotient_small(cents("trip_distance_miles") * 60, m)
    return F.when(m > 0, hundredths.cast("double") / 100.0)


def tip_pct_of_fare() -> Column:
    """tip / fare * 100 rounded half away from zero to 2 places, as double; null unless fare > 0."""
    fare = F.col("fare_amount_usd")
    hundredths = rounded_quotient_small(cents("tip_amount_usd") * 10000, cents(fare))
    return F.when(fare > 0, hundredths.cast("double") / 100.0)


def is_cash_tip_unobservable(cfg: BuildConfig = DEFAULT_CONFIG) -> Column:
    return F.coalesce(F.col("payment_type").isin(*cfg.unobservable_tip_codes), F.lit(False))


def is_airport_trip(cfg: BuildConfig = DEFAULT_CONFIG) -> Column:
    """Either end's service zone is the airport value; unmatched zones count as not airport."""
    a = F.lit(cfg.airport_service_zone)
    return (F.coalesce(F.col("pickup_service_zone") == a, F.lit(False))
            | F.coalesce(F.col("dropoff_service_zone") == a, F.lit(False)))


def zone_role(zones: DataFrame, role: str) -> DataFrame:
    """The staged zone lookup with its columns prefixed for one trip end."""
    return zones.select(
        F.col("location_id").alias(f"{role}_location_id"),
        F.col("borough").alias(f"{role}_borough"),
        F.col("zone_name").alias(f"{role}_zone_name"),
        F.col("service_zone").alias(f"{role}_service_zone"),
    )


def trip_duration_speed(deduped: DataFrame) -> DataFrame:
    m = trip_duration_minutes()
    return deduped.select(
        *TRIP_KEY,
        m.alias("trip_duration_minutes"),
        average_speed_mph(m).alias("average_speed_mph"),
    )


def trip_tip_metrics(deduped: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    return deduped.select(
        *TRIP_KEY,
        "payment_type",
        tip_pct_of_fare().alias("tip_pct_of_fare"),
        is_cash_tip_unobservable(cfg).alias("is_cash_tip_unobservable"),
    )


def airport_trip_flags(deduped: DataFrame, zones: DataFrame,
                       cfg: BuildConfig = DEFAULT_CONFIG, sizes_checked: bool = False) -> DataFrame:
    sz = zones.select("location_id", "service_zone")
    if not sizes_checked:
        sz = sized_broadcast(sz, cfg.broadcast_row_limit)
    pu = sz.select(F.col("location_id").alias("pickup_location_id"),
                   F.col("service_zone").alias("pickup_service_zone"))
    do = sz.select(F.col("location_id").alias("dropoff_location_id"),
                   F.col("service_zone").alias("dropoff_service_zone"))
    out = deduped.select(*TRIP_KEY).join(pu, "pickup_location_id", "left").join(
        do, "dropoff_location_id", "left")
    return out.select(*TRIP_KEY, "pickup_service_zone", "dropoff_service_zone",
                      is_airport_trip(cfg).alias("is_airport_trip"))


def trips_enriched(deduped: DataFrame, zones: DataFrame, payment_types: DataFrame,
                   rate_codes: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG,
                   sizes_checked: bool = False) -> DataFrame:
    """Deduplicated trips with lookup labels and derived duration, speed, tip and airport columns.

    Each lookup is broadcast only after its row count is checked against the
    configured limit; pass ``sizes_checked`` when the caller already did so.
    """
    if not sizes_checked:
        limit = cfg.broadcast_row_limit
        zones = sized_broadcast(zones, limit)
        payment_types = sized_broadcast(payment_types, limit)
        rate_codes = sized_broadcast(rate_codes, limit)
    out = lookup_join(deduped, zone_role(zones, "pickup"), "pickup_location_id")
    out = lookup_join(out, zone_role(zones, "dropoff"), "dropoff_location_id")
    out = lookup_join(out, payment_types, "payment_type")
    out = lookup_join(out, rate_codes, "rate_code_id")
    m = trip_duration_minutes()
    out = out.select(
        "*",
        m.alias("trip_duration_minutes"),
        average_speed_mph(m).alias("average_speed_mph"),
        tip_pct_of_fare().alias("tip_pct_of_fare"),
        is_airport_trip(cfg).alias("is_airport_trip"),
        is_cash_tip_unobservable(cfg).alias("is_cash_tip_unobservable"),
    )
    return out.select(*ENRICHED_COLUMNS)


def fct_trips(enriched: DataFrame) -> DataFrame:
    """The trip fact: enriched trips without suspect rows (filtered after dedupe)."""
    return enriched.where(~F.col("is_suspect_row")).select(*FACT_COLUMNS)
