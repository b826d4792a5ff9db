"""Data-quality checks.

Every check yields rows of ``(table_name, column_name, check_name, severity,
failures)``; zero failures is a pass.  Checks are built to touch each table
as few times as possible:

* null counts of many columns are one aggregation pass (``count_if`` each);
* a not-null and a uniqueness check on the same column share one ``groupBy``
  on that column (the null group counts the nulls);
* relationship checks are ``left_anti`` joins against a lookup broadcast
  after a size check.

The detail queries (which rows or values fail) are separate functions so a
report never has to materialise them.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.config import (
    ACCEPTED_PAYMENT_TYPES,
    ACCEPTED_RATE_CODES,
    ACCEPTED_STORE_AND_FWD_FLAGS,
    ACCEPTED_VENDOR_IDS,
    DEFAULT_CONFIG,
    BuildConfig,
)
from fareline.operators.joins import sized_broadcast
from fareline.operators.key_filter import may_repeat
from fareline.sources.trips import TRIP_KEY

ERROR = "error"
WARN = "warn"

CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("failures", T.LongType()),
])

REQUIRED_TRIP_COLUMNS = (
    "vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id",
)

# Accepted values of the coded staged trip columns.
ACCEPTED_TRIP_VALUES: tuple[tuple[str, tuple], ...] = (
    ("vendor_id", ACCEPTED_VENDOR_IDS),
    ("rate_code_id", ACCEPTED_RATE_CODES),
    ("store_and_fwd_flag", ACCEPTED_STORE_AND_FWD_FLAGS),
    ("payment_type", ACCEPTED_PAYMENT_TYPES),
)


def _check_row(table: str, column: str | None, check: str, severity: str, failures: Column) -> list[Column]:
    return [
        F.lit(table).alias("table_name"),
        F.lit(column).cast("string").alias("column_name"),
        F.lit(check).alias("check_name"),
        F.lit(severity).alias("severity"),
        failures.cast("long").alias("failures"),
    ]


def unroll(one_row: DataFrame, rows: Sequence[Sequence[Column]]) -> DataFrame:
    """Turn a one-row aggregate into several rows, one per list of columns.

    The aggregate is computed once; ``explode`` over an array of structs
    unrolls it without a union of separate scans.
    """
    structs = [F.struct(*cols) for cols in rows]
    return one_row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def union_checks(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_counts(df: DataFrame, table: str, columns: Sequence[str], severity: str = ERROR) -> DataFrame:
    """One not_null check row per column, from a single aggregation pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    return unroll(agg, [_check_row(table, c, "not_null", severity, F.col(f"n{i}"))
                        for i, c in enumerate(columns)])


def key_checks(df: DataFrame, table: str, column: str, severity: str = ERROR, stored: bool = False) -> DataFrame:
    """not_null (rows with a null) and unique (non-null values on more than one row).

    One ``groupBy`` on the column serves both checks.  With ``stored``, for large
    tables that are cheap to read twice, only values that may repeat are shuffled.
    """
    if stored:
        df = df.where(F.col(column).isNull() | may_repeat(df, [column]))
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    agg = counts.agg(
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count_if(F.col(column).isNotNull() & (F.col("n") > 1)).alias("dupes"),
    )
    return unroll(agg, [
        _check_row(table, column, "not_null", severity, F.col("nulls")),
        _check_row(table, column, "unique", severity, F.col("dupes")),
    ])


def relationship_check(child: DataFrame, table: str, column: str, parent: DataFrame,
                       parent_column: str, severity: str = ERROR,
                       max_rows: int = DEFAULT_CONFIG.broadcast_row_limit) -> DataFrame:
    """Child rows whose non-null key has no equal parent key."""
    return orphans(child, column, parent, parent_column, max_rows).agg(
        *_check_row(table, column, "relationships", severity, F.count(F.lit(1)))
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
            max_rows: int = DEFAULT_CONFIG.broadcast_row_limit) -> DataFrame:
    keys = sized_broadcast(parent.select(F.col(parent_column).alias("_parent_key")).distinct(), max_rows)
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


# Staged trips -----------------------------------------------------------------

def required_column_nulls(staged: DataFrame) -> DataFrame:
    """Null counts of the trip columns that must never be null."""
    return not_null_counts(staged, "staged_trips", REQUIRED_TRIP_COLUMNS).select(
        "column_name", F.col("failures").alias("null_rows")
    )


def accepted_value_violations(staged: DataFrame) -> DataFrame:
    """(column_name, value, row_count) for coded values outside their accepted lists.

    All four columns are checked in one pass: each row is exploded into its
    failing (column, value) pairs, which are then counted; the partial
    aggregate keeps the shuffle to one row per distinct failing value per task.
    """
    pairs = F.array(*[
        F.when(F.col(c).isNotNull() & ~F.col(c).isin(*vals),
               F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
        for c, vals in ACCEPTED_TRIP_VALUES
    ])
    bad = staged.select(F.explode(F.filter(pairs, lambda x: x.isNotNull())).alias("p"))
    return bad.groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def out_of_range_timestamps(staged: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Counts of non-null trip times outside the window, both bounds inclusive."""
    lo = F.lit(cfg.window_start.isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(cfg.window_end.isoformat(sep=" ")).cast("timestamp_ntz")
    cols = ("pickup_datetime", "dropoff_datetime")
    agg = staged.agg(*[F.count_if((F.col(c) < lo) | (F.col(c) > hi)).alias(c) for c in cols])
    return unroll(agg, [
        [F.lit(c).alias("column_name"), F.col(c).cast("long").alias("violating_rows")] for c in cols
    ])


# Numeric plausibility ranges of cleansed trips.
def _ranges(cfg: BuildConfig) -> tuple[tuple[str, object, object], ...]:
    b = cfg.bounds
    return (
        ("trip_distance_miles", Decimal(b.distance_min), Decimal(b.distance_max)),
        ("fare_amount_usd", Decimal(b.fare_min), Decimal(b.fare_max)),
        ("passenger_count", b.passengers_min, b.passengers_max),
    )


def accepted_range_violations(cleansed: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Counts of non-null cleansed values outside their inclusive plausible ranges."""
    rng = _ranges(cfg)
    agg = cleansed.agg(*[
        F.count_if((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi))).alias(c) for c, lo, hi in rng
    ])
    return unroll(agg, [
        [F.lit(c).alias("column_name"), F.col(c).cast("long").alias("violating_rows")]
        for c, _, _ in rng
    ])


# Lookups and dimensions -------------------------------------------------------------

def lookup_key_checks(zones: DataFrame, payment_types: DataFrame, rate_codes: DataFrame,
                      dim_zone: DataFrame, dim_date: DataFrame) -> DataFrame:
    parts = [
        key_checks(zones, "staged_zones", "location_id"),
        key_checks(payment_types, "staged_payment_types", "payment_type"),
        key_checks(rate_codes, "staged_rate_codes", "rate_code_id"),
        key_checks(dim_zone, "dim_zone", "zone_key"),
        key_checks(dim_zone, "dim_zone", "location_id"),
        key_checks(dim_date, "dim_date", "date_day"),
        not_null_counts(zones, "staged_zones", ["borough"]),
        not_null_counts(payment_types, "staged_payment_types", ["payment_type_label"]),
        not_null_counts(rate_codes, "staged_rate_codes", ["rate_code_label"]),
    ]
    return union_checks(parts).select("table_name", "column_name", "check_name", "failures")


def trip_key_checks(deduped: DataFrame, enriched: DataFrame, fct: DataFrame) -> DataFrame:
    parts = [
        key_checks(df, name, "trip_surrogate_id")
        for name, df in (("trips_deduped", deduped), ("trips_enriched", enriched), ("fct_trips", fct))
    ]
    return union_checks(parts).select("table_name", "check_name", "failures")


def mart_key_checks(zone_mart: DataFrame, dim_zone: DataFrame, pay_mart: DataFrame,
                    payment_types: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    limit = cfg.broadcast_row_limit
    parts = [
        key_checks(zone_mart, "revenue_by_pickup_zone", "pickup_location_id"),
        relationship_check(zone_mart, "revenue_by_pickup_zone", "pickup_location_id",
                           dim_zone, "location_id", max_rows=limit),
        key_checks(pay_mart, "payment_type_behavior", "payment_type"),
        relationship_check(pay_mart, "payment_type_behavior", "payment_type",
                           payment_types, "payment_type", max_rows=limit),
    ]
    return union_checks(parts).select("table_name", "column_name", "check_name", "failures")


# Fact checks ------------------------------------------------------------------

# Zone roles checked against the zone dimension, with their severities.
ZONE_ROLES = (("pickup", "pickup_location_id", ERROR), ("dropoff", "dropoff_location_id", WARN))


def orphan_zone_references(fct: DataFrame, dim_zone: DataFrame,
                           cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """(role, location_id, row_count) for fact zone ids missing from the zone dimension.

    Each role's ids are first counted per id (a partial aggregate, at most one
    row per zone id and task), and only the counts meet the dimension.
    """
    parts = []
    for role, col, _ in ZONE_ROLES:
        counts = fct.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("location_id")).agg(
            F.count(F.lit(1)).alias("row_count"))
        missing = orphans(counts, "location_id", dim_zone, "location_id", cfg.broadcast_row_limit)
        parts.append(missing.select(F.lit(role).alias("role"), "location_id", "row_count"))
    return parts[0].unionByName(parts[1])


def negative_revenue_trips(fct: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fact trips with a negative total that are not no-charge, disputed or voided."""
    exempt = F.col("payment_type").isin(*cfg.negative_total_exempt_codes)
    return fct.where((F.col("total_amount_usd") < 0) & ~exempt).select(
        *TRIP_KEY, "payment_type", "fare_amount_usd", "tip_amount_usd", "tolls_amount_usd",
        "total_amount_usd",
    )


def pickup_not_before_dropoff(fct: DataFrame) -> DataFrame:
    return fct.where(F.col("pickup_datetime") >= F.col("dropoff_datetime")).select(*TRIP_KEY)


def zero_tip_card_share(fct: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row when more than the threshold share of card trips has a zero tip."""
    card = fct.where(F.col("payment_type") == cfg.card_payment_code)
    agg = card.agg(
        F.count(F.lit(1)).alias("total_cc_trips"),
        F.count_if(F.col("tip_amount_usd") == 0).alias("zero_tip_cc_trips"),
    )
    return agg.where(
        F.col("zero_tip_cc_trips").cast("double") > F.lit(cfg.zero_tip_threshold) * F.col("total_cc_trips")
    )


def mart_reconciliation(fct: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Whether each mart's trip counts add up to the population it was built from.

    The fact is scanned once for both populations; the per-mart expectations are
    unrolled from that single row and matched to the mart sums by name.
    """
    counts = fct.agg(
        F.count(F.lit(1)).alias("all_trips"),
        F.count_if(~F.col("is_cash_tip_unobservable")).alias("observed_trips"),
    )
    expected = counts.select(F.explode(F.array(*[
        F.struct(
            F.lit(name).alias("mart_name"),
            F.col("observed_trips" if name == "tip_rate_by_time" else "all_trips")
            .cast("long").alias("expected_trip_count"),
        )
        for name in marts
    ])).alias("e")).select("e.*")
    sums = union_checks([
        mart.agg(F.coalesce(F.sum("trip_count"), F.lit(0)).cast("long").alias("mart_trip_count"))
        .select(F.lit(name).alias("mart_name"), "mart_trip_count")
        for name, mart in marts.items()
    ])
    return sums.join(expected, "mart_name").select(
        "mart_name", "mart_trip_count", "expected_trip_count",
        (F.col("mart_trip_count") == F.col("expected_trip_count")).alias("matches"),
    )


def with_status(checks: DataFrame) -> DataFrame:
    """Adds ``status``: pass with no failures, otherwise the check's severity."""
    return checks.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    )


def report_row(table: str, column: str | None, check: str, severity: str,
               failures: DataFrame) -> DataFrame:
    """A check row whose failure count is the row count of a detail frame."""
    return failures.agg(*_check_row(table, column, check, severity, F.count(F.lit(1))))
