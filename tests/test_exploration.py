"""Approximate and sampled answers checked against exact brute-force results."""

import math
from collections import Counter

import pandas as pd
import pytest

from conftest import DATA_DIR
from fareline.operators import analytics
from fareline import jobs
from fareline.plans.tables import TripTables

FOLDER = f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="module")
def fact(spark):
    return TripTables.in_folder(spark, FOLDER).fct.select(
        "trip_surrogate_id", "pickup_datetime", "pickup_location_id", "dropoff_location_id",
        "fare_amount_usd", "trip_duration_minutes", "payment_type",
    ).toPandas()


def test_distinct_routes_within_five_percent(spark, fact):
    exact = fact.assign(day=fact.pickup_datetime.dt.date).groupby("day").apply(
        lambda g: len(set(zip(g.pickup_location_id, g.dropoff_location_id))), include_groups=False)
    got = {r["pickup_date"]: r["approx_distinct_routes"]
           for r in jobs.approx_distinct_routes_by_day(spark, FOLDER).collect()}
    assert set(got) == set(exact.index)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return positions and any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)


def test_fare_quantiles_rank_error(spark, fact):
    rows = jobs.approx_fare_quantiles_by_zone(spark, FOLDER).collect()
    groups = {k: [float(v) for v in g.fare_amount_usd.dropna()] for k, g in fact.groupby("pickup_location_id")}
    counts = fact.groupby("pickup_location_id").size()
    assert len(rows) == sum(1 for v in groups.values() if v)
    for r in rows:
        vals = groups[r["pickup_location_id"]]
        assert r["trip_count"] == counts[r["pickup_location_id"]]
        assert _rank_ok(vals, 0.5, r["fare_p50"]) and _rank_ok(vals, 0.9, r["fare_p90"])


def test_duration_quantiles_rank_error(spark, fact):
    hours = fact.pickup_datetime.dt.hour
    for r in jobs.approx_duration_quantiles_by_hour(spark, FOLDER).collect():
        vals = [float(v) for v in fact.trip_duration_minutes[hours == r["pickup_hour"]]]
        assert r["trip_count"] == len(vals)
        for q, col in ((0.5, "duration_p50"), (0.9, "duration_p90"), (0.99, "duration_p99")):
            assert _rank_ok(vals, q, r[col])


def test_heavy_hitters(spark, fact):
    total = len(fact)
    exact = Counter(zip(fact.pickup_location_id, fact.dropoff_location_id))
    kth = sorted(exact.values(), reverse=True)[19]
    rows = jobs.top_routes_heavy_hitters(spark, FOLDER).collect()
    got = {(r["pickup_location_id"], r["dropoff_location_id"]): r["approx_trip_count"] for r in rows}
    assert len(got) <= 20
    for pair, n in got.items():
        assert abs(n - exact[pair]) <= 0.001 * total
        assert exact[pair] >= kth - 0.002 * total
    for pair, n in exact.items():
        if n > kth + 0.002 * total:
            assert pair in got


def test_sample_is_deterministic_and_in_proportion(spark, fact):
    first = jobs.trip_sample_by_payment(spark, FOLDER)
    a = sorted(r["trip_surrogate_id"] for r in first.collect())
    b = sorted(r["trip_surrogate_id"] for r in jobs.trip_sample_by_payment(spark, FOLDER).collect())
    assert a == b and len(set(a)) == len(a)
    assert set(a) <= set(fact.trip_surrogate_id)
    kept = pd.Series(a).map(dict(zip(fact.trip_surrogate_id, fact.payment_type.astype("Int64")))).value_counts(dropna=False)
    for ptype, n in fact.payment_type.astype("Int64").value_counts(dropna=False).items():
        k = int(kept.get(ptype, 0))
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_top_zones_for_every_metric_and_borough(spark):
    kind = ("pickup_location_id int, pickup_zone_name string, pickup_borough string, trip_count long, "
            "total_revenue_usd decimal(18,2), avg_fare_usd decimal(10,2)")
    zones = spark.createDataFrame(
        [(1, "a", "X", 5, None, None), (2, "b", "X", 9, None, None), (3, "c", None, 7, None, None)], kind)
    rows = analytics.top_zones_by_metric(zones, n=2).where("metric = 'trip_count'").collect()
    assert {(r["borough_choice"], r["rank"]): r["pickup_location_id"] for r in rows} == {
        ("All", 1): 2, ("All", 2): 3, ("X", 1): 2, ("X", 2): 1}
