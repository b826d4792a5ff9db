"""The full data-quality suite over the trip tables, as one report table.

The suite covers the raw code lists, the staged tables, the silver tables, the
dimensions, the fact and the two keyed marts.  The report is a single plan:
checks on the same table share its subplan.  Many checks read the deduplicated
trips or what follows from them, so large ones are stored first and given as
``t.deduped``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators import quality as q
from fareline.operators.dedupe import key_collisions
from fareline.plans.tables import TripTables
from fareline.sources.lookups import read_payment_types, read_rate_codes

REPORT_COLUMNS = ("check_name", "table_name", "column_name", "severity", "failures", "status")


def code_list_checks(t: TripTables) -> list[DataFrame]:
    """Key and label checks on the payment and rate code lists as delivered."""
    pay = read_payment_types(t.spark, t.inputs.lookups)
    rate = read_rate_codes(t.spark, t.inputs.lookups)
    return [
        q.key_checks(pay, "payment_types", "payment_type_code"),
        q.not_null_counts(pay, "payment_types", ["payment_type_label"]),
        q.key_checks(rate, "rate_codes", "rate_code_id"),
        q.not_null_counts(rate, "rate_codes", ["rate_code_label"]),
    ]


def staged_trip_checks(t: TripTables) -> list[DataFrame]:
    staged = t.staged_trips
    accepted = q.accepted_value_violations(staged).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("failures"))
    accepted_rows = F.broadcast(
        t.spark.createDataFrame([(c,) for c, _ in q.ACCEPTED_TRIP_VALUES], "column_name string")
    ).join(accepted, "column_name", "left").select(
        F.lit("staged_trips").alias("table_name"), "column_name",
        F.lit("accepted_values").alias("check_name"), F.lit(q.ERROR).alias("severity"),
        F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"),
    )
    ranges = q.out_of_range_timestamps(staged, t.cfg).select(
        F.lit("staged_trips").alias("table_name"), "column_name",
        F.lit("accepted_range").alias("check_name"), F.lit(q.WARN).alias("severity"),
        F.col("violating_rows").alias("failures"),
    )
    return [q.not_null_counts(staged, "staged_trips", q.REQUIRED_TRIP_COLUMNS), accepted_rows, ranges]


def staged_lookup_checks(t: TripTables) -> dict[str, list[DataFrame]]:
    """By table, so that a build can gate each lookup on its own checks."""
    keys = {"staged_zones": ("location_id", "borough"), "staged_payment_types": ("payment_type", "payment_type_label"),
            "staged_rate_codes": ("rate_code_id", "rate_code_label")}
    return {name: [q.key_checks(getattr(t, name), name, key), q.not_null_counts(getattr(t, name), name, [label])]
            for name, (key, label) in keys.items()}


def dimension_checks(t: TripTables) -> list[DataFrame]:
    return [
        q.key_checks(t.dim_zone, "dim_zone", "zone_key"),
        q.key_checks(t.dim_zone, "dim_zone", "location_id"),
        q.key_checks(t.dim_date, "dim_date", "date_day"),
    ]


def cleansed_checks(t: TripTables) -> list[DataFrame]:
    ranges = q.accepted_range_violations(t.cleansed, t.cfg).select(
        F.lit("trips_cleansed").alias("table_name"), "column_name",
        F.lit("accepted_range").alias("check_name"), F.lit(q.WARN).alias("severity"),
        F.col("violating_rows").alias("failures"),
    )
    collisions = q.report_row("trips_cleansed", "trip_key", "key_collisions", q.WARN,
                              key_collisions(t.cleansed))
    return [ranges, collisions]


def silver_key_checks(t: TripTables, stored: bool = False) -> list[DataFrame]:
    return [
        q.key_checks(t.deduped, "trips_deduped", "trip_surrogate_id", stored=stored),
        q.key_checks(t.enriched, "trips_enriched", "trip_surrogate_id", stored=stored),
    ]


def fact_checks(t: TripTables, stored: bool = False) -> list[DataFrame]:
    fct = t.fct
    orphans = q.orphan_zone_references(fct, t.dim_zone, t.cfg)
    orphan_rows = [
        orphans.where(F.col("role") == role).agg(
            F.lit("fct_trips").alias("table_name"), F.lit(col).alias("column_name"),
            F.lit("relationships").alias("check_name"), F.lit(sev).alias("severity"),
            F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("failures"),
        )
        for role, col, sev in q.ZONE_ROLES
    ]
    return [
        q.key_checks(fct, "fct_trips", "trip_surrogate_id", stored=stored),
        *orphan_rows,
        q.report_row("fct_trips", "total_amount_usd", "no_negative_revenue", q.WARN,
                     q.negative_revenue_trips(fct, t.cfg)),
        q.report_row("fct_trips", "pickup_datetime", "pickup_before_dropoff", q.ERROR,
                     q.pickup_not_before_dropoff(fct)),
        q.report_row("fct_trips", "tip_amount_usd", "zero_tip_card_share", q.WARN,
                     q.zero_tip_card_share(fct, t.cfg)),
    ]


def mart_checks(t: TripTables) -> list[DataFrame]:
    checks = q.mart_key_checks(t.revenue_by_pickup_zone, t.dim_zone, t.payment_type_behavior,
                               t.staged_payment_types, t.cfg)
    return [checks.select("table_name", "column_name", "check_name",
                          F.lit(q.ERROR).alias("severity"), "failures")]


def quality_report(t: TripTables, stored: bool = False) -> DataFrame:
    """Every check with its table, column, severity, failure count and status.

    ``stored`` tells that the deduplicated trips are read from a table, so keys are checked by their hashes first.
    """
    parts = [
        *code_list_checks(t), *staged_trip_checks(t), *sum(staged_lookup_checks(t).values(), []),
        *dimension_checks(t), *cleansed_checks(t), *silver_key_checks(t, stored), *fact_checks(t, stored),
        *mart_checks(t),
    ]
    return q.with_status(q.union_checks(parts)).select(*REPORT_COLUMNS)
