"""Runnable jobs: each takes a session and the folder holding the raw tables.

A folder holds ``trips.parquet`` (current layout), ``trips_legacy.parquet``
(older layout), ``taxi_zones.parquet``, ``payment_types.parquet`` and
``rate_codes.parquet``.  Every job returns a DataFrame; jobs whose table is
persisted write it to the session's warehouse first and return it read back.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fareline.models import demand
from fareline.operators import (analytics, audit, cleanse, corrections, dedupe, enrich, exploration, graph, jitter, occupancy,
                                profile)
from fareline.operators import quality as q
from fareline.plans import build, checks, incremental, resends
from fareline.plans.tables import TripInputs, TripTables
from fareline.sources import snapshots
from fareline.sources.trips import TRIP_KEY
from fareline.sources.warehouse import Warehouse, shared_folder
from fareline.models import trips as trip_models
from fareline.streaming import trips as stream_trips

MART_NAMES = ("trips_by_time", "revenue_by_pickup_zone", "payment_type_behavior", "tip_rate_by_time")
#: What the marts read of the fact.
MART_INPUTS = ("pickup_datetime", "pickup_location_id", "pickup_borough", "pickup_zone_name", "pickup_service_zone",
               "payment_type", "payment_type_label", "fare_amount_usd", "tip_amount_usd", "total_amount_usd",
               "trip_distance_miles", "trip_duration_minutes", "tip_pct_of_fare", "is_airport_trip", "is_cash_tip_unobservable")


def _tables(spark: SparkSession, folder: str) -> TripTables:
    return TripTables.in_folder(spark, folder)


def _warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Where single-table jobs publish their table (apart from the full build's tables)."""
    return Warehouse.for_inputs(spark, folder, name="tables")


def _build_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse the full build publishes to and dashboards read from."""
    return Warehouse.for_inputs(spark, folder, name="warehouse")


def _run_warehouse(spark: SparkSession, name: str) -> Warehouse:
    """A new, empty folder for one run of a job that keeps state between its steps."""
    return Warehouse(spark, f"{shared_folder(spark)}/runs/{name}/{uuid.uuid4().hex}")


def _fact(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The trip fact for jobs that scan it several times, checkpointed so that no pass recomputes it.

    Only the given columns are stored (default: all).
    """
    shared_folder(spark)
    return _tables(spark, folder).fct.select(*columns or "*").checkpoint()


def _marts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All marts, from one computation of the fact."""
    t = _tables(spark, folder)
    t.fct = _fact(spark, folder, *MART_INPUTS)
    return {name: getattr(t, name) for name in MART_NAMES}


# Staging ------------------------------------------------------------------

def staged_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered trip record, both layouts, canonical names and types."""
    return _tables(spark, folder).staged_trips


def staged_zones(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder).staged_zones


def staged_payment_types(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder).staged_payment_types


def staged_rate_codes(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder).staged_rate_codes


# Cleansing ----------------------------------------------------------------

def trips_in_window(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cleanse.filter_time_window(t.staged_trips, t.cfg)


def valid_trips(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cleanse.filter_valid_trips(t.staged_trips, t.cfg)


def trips_cleansed(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed records, written to the warehouse as the silver cleansed table."""
    return _warehouse(spark, folder).write(_tables(spark, folder).cleansed, "trips_cleansed")


def suspect_trips(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cleanse.suspect_trips(t.cleansed, t.cfg)


def rejected_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Records cleansing drops, with their reason, written to a quarantine table."""
    t = _tables(spark, folder)
    return _warehouse(spark, folder).write(
        cleanse.rejected_trip_rows(t.staged_trips, t.cfg), "quarantine_trip_rows"
    )


def cleansing_drop_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cleanse.cleansing_drop_rate(t.staged_trips, t.cfg)


def suspect_share_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.suspect_share_by_vendor(_tables(spark, folder).cleansed)


# Deduplication and enrichment --------------------------------------------

def trips_deduped(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark, folder).write(_tables(spark, folder).deduped, "trips_deduped")


def dedupe_discards(spark: SparkSession, folder: str) -> DataFrame:
    """Records deduplication drops, written to an audit table."""
    return _warehouse(spark, folder).write(
        dedupe.dedupe_discards(_tables(spark, folder).cleansed), "dedupe_discards"
    )


def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe.key_collisions(_tables(spark, folder).cleansed)


def trip_duration_speed(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.trip_duration_speed(_tables(spark, folder).deduped)


def trip_tip_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return enrich.trip_tip_metrics(t.deduped, t.cfg)


def airport_trip_flags(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return enrich.airport_trip_flags(t.deduped, t.zones_lookup, t.cfg, sizes_checked=True)


def trips_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark, folder).write(_tables(spark, folder).enriched, "trips_enriched")


def fct_trips(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark, folder).write(_tables(spark, folder).fct, "fct_trips")


# Dimensions and marts -----------------------------------------------------

def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark, folder).write(_tables(spark, folder).dim_date, "dim_date")


def dim_zone(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark, folder).write(_tables(spark, folder).dim_zone, "dim_zone")


def trips_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark, folder).write(_tables(spark, folder).trips_by_time, "trips_by_time")


def revenue_by_pickup_zone(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark, folder).write(
        _tables(spark, folder).revenue_by_pickup_zone, "revenue_by_pickup_zone"
    )


def payment_type_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark, folder).write(
        _tables(spark, folder).payment_type_behavior, "payment_type_behavior"
    )


def tip_rate_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark, folder).write(_tables(spark, folder).tip_rate_by_time, "tip_rate_by_time")


# Dashboard answers ------------------------------------------------------------

def ordered_trips_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ordered_trips_by_time(_tables(spark, folder).trips_by_time)


def ordered_revenue_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ordered_revenue_by_zone(_tables(spark, folder).revenue_by_pickup_zone)


def ordered_payment_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ordered_payment_behavior(_tables(spark, folder).payment_type_behavior)


def ordered_tip_rate_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ordered_tip_rate_by_time(_tables(spark, folder).tip_rate_by_time)


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.headline_kpis(_tables(spark, folder).trips_by_time)


def volume_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.volume_by_day(_tables(spark, folder).trips_by_time)


def volume_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.volume_by_week(_tables(spark, folder).trips_by_time)


def volume_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.volume_by_hour(_tables(spark, folder).trips_by_time)


def volume_by_iso_year_week(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.volume_by_iso_year_week(_tables(spark, folder).fct)


def payment_share(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.payment_share(_tables(spark, folder).payment_type_behavior)


def payment_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.payment_comparison(_tables(spark, folder).payment_type_behavior)


def tip_rate_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.tip_rate_heatmap(_tables(spark, folder).tip_rate_by_time)


def trip_count_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.trip_count_heatmap(_tables(spark, folder).tip_rate_by_time)


def pickup_boroughs(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.pickup_boroughs(_tables(spark, folder).revenue_by_pickup_zone)


def top_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 pickup zones with the greatest total revenue."""
    return analytics.top_zones(_tables(spark, folder).revenue_by_pickup_zone)


def top_zones_by_metric(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 top pickup zones for every metric and borough that a dashboard offers."""
    return analytics.top_zones_by_metric(_tables(spark, folder).revenue_by_pickup_zone)


def top_zones_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_zones_by_borough(_tables(spark, folder).revenue_by_pickup_zone)


def zone_share_of_borough(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.zone_share_of_borough(_tables(spark, folder).revenue_by_pickup_zone)


def borough_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.borough_flow_matrix(_tables(spark, folder).fct)


def daily_borough_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_borough_revenue(_tables(spark, folder).fct)


def rolling_seven_day_volume(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return analytics.rolling_seven_day_volume(t.dim_date, t.fct)


# Data-quality checks ----------------------------------------------------------

def required_column_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return q.required_column_nulls(_tables(spark, folder).staged_trips)


def accepted_value_violations(spark: SparkSession, folder: str) -> DataFrame:
    return q.accepted_value_violations(_tables(spark, folder).staged_trips)


def out_of_range_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return q.out_of_range_timestamps(t.staged_trips, t.cfg)


def accepted_range_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return q.accepted_range_violations(t.cleansed, t.cfg)


def lookup_key_checks(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return q.lookup_key_checks(t.staged_zones, t.staged_payment_types, t.staged_rate_codes,
                               t.dim_zone, t.dim_date)


def trip_key_checks(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return q.trip_key_checks(t.deduped, t.enriched, t.fct)


def mart_key_checks(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return q.mart_key_checks(t.revenue_by_pickup_zone, t.dim_zone, t.payment_type_behavior,
                             t.staged_payment_types, t.cfg)


def orphan_zone_references(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return q.orphan_zone_references(t.fct, t.dim_zone, t.cfg)


def negative_revenue_trips(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return q.negative_revenue_trips(t.fct, t.cfg)


def pickup_not_before_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    return q.pickup_not_before_dropoff(_tables(spark, folder).fct)


def zero_tip_card_share(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return q.zero_tip_card_share(t.fct, t.cfg)


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return q.mart_reconciliation(t.fct, _marts(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole check suite as one table with a pass, warn or error status per check.

    The deduplicated trips are stored once for all checks, without their ids, which are as long as all else.
    """
    t = _tables(spark, folder)
    trips = t.deduped.drop("trip_surrogate_id")
    t.deduped = dedupe.with_ids(_run_warehouse(spark, "quality_report").write(trips, "trips_deduped"))
    return checks.quality_report(t, stored=True)


# Builds, snapshots and serving ------------------------------------------------

def full_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every trip table from the raw files with checks gating publication."""
    return build.full_build(spark, TripInputs.in_folder(folder), _build_warehouse(spark, folder))


def export_mart_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four marts as Parquet snapshots under the warehouse's snapshot folder."""
    out = _build_warehouse(spark, folder).path("snapshots")
    return snapshots.export_marts(spark, _marts(spark, folder), out)


def read_mart_with_fallback(spark: SparkSession, folder: str, mart: str = "trips_by_time") -> DataFrame:
    """A mart as last built, or else its snapshot; with neither, snapshots are exported first."""
    built, folders = _build_warehouse(spark, folder), _build_warehouse(spark, folder).path("snapshots")
    if not built.exists(mart) and not built.exists(f"snapshots/{mart}"):
        snapshots.export_marts(spark, _marts(spark, folder), folders)
    return snapshots.read_mart(spark, mart, built, folders)


# Exploration, audit and graph ------------------------------------------------------

def file_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audit.file_load_summary(t.staged_trips, t.deduped, t.cfg)


def approx_distinct_routes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.approx_distinct_routes_by_day(_tables(spark, folder).fct)


def approx_fare_quantiles_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.approx_fare_quantiles_by_zone(_tables(spark, folder).fct)


def approx_duration_quantiles_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.approx_duration_quantiles_by_hour(_tables(spark, folder).fct)


def top_routes_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.top_routes_heavy_hitters(_tables(spark, folder).fct)


def trip_sample_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.trip_sample_by_payment(_tables(spark, folder).fct)


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted PageRank of zones over the fact's trips."""
    return graph.zone_flow_rank(_tables(spark, folder).fct)


def jitter_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return jitter.jitter_duplicate_clusters(_fact(spark, folder, "trip_surrogate_id", *TRIP_KEY))


def build_without_resends(spark: SparkSession, folder: str) -> DataFrame:
    """The fact with every trip resent under a jittered clock counted once, written with marts of its own."""
    return resends.build_without_resends(_tables(spark, folder), _run_warehouse(spark, "without_resends"))


def incremental_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered trip files into a fresh store of trips, fact and marts.

    Each call starts a new store, so every delivered file is new to it; an
    ``IncrementalLoad`` on a kept warehouse resumes from its load log and
    merges only the files delivered since.
    """
    wh = _run_warehouse(spark, "incremental_file_load")
    return incremental.incremental_file_load(spark, TripInputs.in_folder(folder), wh)


def file_withdrawal(spark: SparkSession, folder: str) -> DataFrame:
    """Load all delivered files into a fresh store and take the last one back out; returns the hourly mart."""
    return incremental.file_withdrawal(spark, TripInputs.in_folder(folder), _run_warehouse(spark, "file_withdrawal"))


def window_rollover(spark: SparkSession, folder: str, start: date = date(2026, 2, 1), end: date = date(2026, 5, 1)) -> DataFrame:
    """Load all delivered files into a fresh store and move its reporting window; returns the hourly mart."""
    return incremental.window_rollover(
        spark, TripInputs.in_folder(folder), _run_warehouse(spark, "window_rollover"), start, end)


# Corrections ---------------------------------------------------------------------

def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """What each delivered file changed in the daily trips and revenue published before it."""
    return corrections.revenue_restatements(_tables(spark, folder).cleansed)


def reversed_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Fact trips whose whole charge a reversal record took back."""
    t = _tables(spark, folder)
    return corrections.reversed_charges(t.staged_trips, t.cfg)


def store_and_fwd_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Store-and-forward records that repeat an earlier one, per vendor and file."""
    return corrections.store_and_fwd_resends(_tables(spark, folder).cleansed)


def unexplained_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between billed totals and listed charges, per vendor and file."""
    return corrections.unexplained_charges(_tables(spark, folder).deduped)


def file_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, distinct values and ends of every column of every delivered file."""
    return profile.file_column_profile(_tables(spark, folder).staged_trips)


# Fleet and demand ----------------------------------------------------------------

def occupied_cabs_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Trips under way at once in each hour, at the peak and on average."""
    t = _tables(spark, folder)
    return occupancy.occupied_cabs_by_hour(t.fct, t.cfg)


def next_pickup_wait_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Time from a drop-off in a zone to the next pickup there."""
    return occupancy.next_pickup_wait_by_zone(_tables(spark, folder).fct)


def zone_demand_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Dates on which a zone's daily demand moved to a new level."""
    t = _tables(spark, folder)
    return demand.zone_demand_shifts(t.fct, t.cfg)


def zones_that_surge_together(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of zones that are unusually busy in the same hours."""
    return demand.zones_that_surge_together(_tables(spark, folder).fct)


# Streaming ---------------------------------------------------------------------

def _stream_run(spark: SparkSession, name: str) -> tuple[Warehouse, str]:
    """A fresh store and a fresh checkpoint folder for one run of a stream.

    A stream resumes from its checkpoint; each call of these jobs starts a new
    checkpoint and so reads all delivered files from the start.
    """
    wh = _run_warehouse(spark, name)
    return wh, wh.path("_checkpoint")


def trip_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the trip record stream into stored deduplicated trips; returns the fact."""
    wh, ck = _stream_run(spark, "trip_stream_upsert")
    return stream_trips.trip_stream_upsert(spark, TripInputs.in_folder(folder), wh, checkpoint=ck)


def stream_trips_by_time(spark: SparkSession, folder: str) -> DataFrame:
    wh, ck = _stream_run(spark, "stream_trips_by_time")
    return stream_trips.stream_trips_by_time(spark, TripInputs.in_folder(folder), wh, checkpoint=ck)


def stream_zone_hour_counts(spark: SparkSession, folder: str) -> DataFrame:
    wh, ck = _stream_run(spark, "stream_zone_hour_counts")
    return stream_trips.stream_zone_hour_counts(spark, TripInputs.in_folder(folder), wh, checkpoint=ck)


def stream_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    wh, ck = _stream_run(spark, "stream_quality_counts")
    return stream_trips.stream_quality_counts(spark, TripInputs.in_folder(folder), wh, checkpoint=ck)


def stream_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    wh, ck = _stream_run(spark, "stream_rejected_rows")
    return stream_trips.stream_rejected_rows(spark, TripInputs.in_folder(folder), wh, checkpoint=ck)


def stream_reversal_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Charges paired with the reversals that take them back, however far apart they arrive."""
    wh, ck = _stream_run(spark, "stream_reversal_matches")
    return stream_trips.stream_reversal_matches(spark, TripInputs.in_folder(folder), wh, checkpoint=ck)


# Learned estimates -------------------------------------------------------------------

def fare_estimate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fare model trained before March and scored on March trips."""
    return trip_models.fare_estimate_model(_fact(spark, folder))


def card_tip_pct_model(spark: SparkSession, folder: str) -> DataFrame:
    return trip_models.card_tip_pct_model(_fact(spark, folder))


def zone_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return trip_models.zone_demand_forecast(_fact(spark, folder))


def trip_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    return trip_models.trip_anomaly_scores(_fact(spark, folder, *TRIP_KEY, *trip_models.ANOMALY_INPUTS))


def zone_hourly_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return trip_models.zone_hourly_profile_clusters(_fact(spark, folder))
