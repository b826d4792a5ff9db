"""Approximate summaries, heavy hitters and sampling over the trip fact.

All of these are single aggregation passes with map-side partial state:
HyperLogLog++ sketches for distinct counts and Greenwald-Khanna summaries for
quantiles keep per-group state bounded no matter how many trips a busy zone or
hour holds, so a hot group never grows one task's memory.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.calendar import hour_of
from fareline.sources.trips import TRIP_KEY

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_routes_by_day(fct: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct (pickup zone, dropoff zone) pairs per pickup date; a null id is a value."""
    route = F.struct("pickup_location_id", "dropoff_location_id")
    return fct.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.approx_count_distinct(route, rsd).cast("double").alias("approx_distinct_routes")
    )


def _quantiles(col: str, probs: tuple[float, ...], accuracy: int) -> Column:
    return F.percentile_approx(F.col(col), list(probs), accuracy)


def approx_fare_quantiles_by_zone(fct: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile fare per pickup zone, with its exact trip count."""
    q = _quantiles("fare_amount_usd", (0.5, 0.9), accuracy)
    out = fct.groupBy("pickup_location_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count("fare_amount_usd").alias("_fares"),
        q.alias("_q"),
    )
    return out.where(F.col("_fares") > 0).select(
        "pickup_location_id", "trip_count",
        F.col("_q")[0].cast("double").alias("fare_p50"),
        F.col("_q")[1].cast("double").alias("fare_p90"),
    )


def approx_duration_quantiles_by_hour(fct: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per pickup hour."""
    q = _quantiles("trip_duration_minutes", (0.5, 0.9, 0.99), accuracy)
    return fct.groupBy(hour_of("pickup_datetime").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trip_count"), q.alias("_q")
    ).select(
        "pickup_hour", "trip_count",
        F.col("_q")[0].cast("double").alias("duration_p50"),
        F.col("_q")[1].cast("double").alias("duration_p90"),
        F.col("_q")[2].cast("double").alias("duration_p99"),
    )


def top_routes_heavy_hitters(fct: DataFrame, k: int = 20) -> DataFrame:
    """The k most travelled (pickup zone, dropoff zone) pairs with their trip counts.

    Counting is a ``groupBy`` whose map-side partial aggregate holds one
    counter per pair seen by a task, so the shuffle carries counters, not
    trips; ``orderBy(...).limit(k)`` keeps k rows per task before the merge.
    """
    counts = fct.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.orderBy(
        F.col("n").desc(), F.col("pickup_location_id").asc_nulls_last(),
        F.col("dropoff_location_id").asc_nulls_last(),
    ).limit(k).select(
        "pickup_location_id", "dropoff_location_id", F.col("n").cast("double").alias("approx_trip_count")
    )


SAMPLE_COLUMNS = (
    "trip_surrogate_id", *TRIP_KEY, "payment_type", "fare_amount_usd", "tip_amount_usd",
    "total_amount_usd",
)


def uniform_draw(id_col: str, seed: int) -> Column:
    """A pseudo-random number in [0, 1) fixed by a row's id and the seed.

    It depends on nothing else, so the same input and seed give the same
    draw however the rows are partitioned or ordered.
    """
    h = F.xxhash64(F.col(id_col), F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_sample(df: DataFrame, strata: str, fraction: float = 0.01, seed: int = 42,
                      fractions: Mapping[object, float] | None = None, id_col: str = "trip_surrogate_id") -> DataFrame:
    """Keep each row independently with its stratum's probability (a Bernoulli draw).

    Rows of every stratum are kept in proportion; ``fractions`` overrides the
    probability of named strata.  No shuffle is needed.
    """
    p: Column = F.lit(fraction)
    for value, frac in (fractions or {}).items():
        p = F.when(F.col(strata) == F.lit(value), F.lit(frac)).otherwise(p)
    return df.where(uniform_draw(id_col, seed) < p)


def trip_sample_by_payment(fct: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A one-percent sample of fact trips drawn within each payment type."""
    return stratified_sample(fct, "payment_type", fraction, seed).select(*SAMPLE_COLUMNS)
