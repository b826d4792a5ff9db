"""Cabs under way, shifts of demand and joint surges against plain Python, on made-up trips."""

import datetime as dt
import itertools
import random

from conftest import DATA_DIR
from fareline import jobs
from fareline.models.demand import frequent_groups, level_stretches
from rows import base_trip, write_inputs

SOURCE = f"{DATA_DIR}/sf0.001"


def test_cabs_under_way_equal_a_sweep(spark, scratch):
    # Made-up trips over minutes and days, some ending as others begin, at the edges of the window too.
    rng, first = random.Random(7), dt.datetime(2026, 1, 1)
    spans = [(0, 90), (90, 91), (3600 * 24 * 89 + 3500, 3600 * 24 * 90 - 0.5), (7200, 7200.25), (7200.25, 7201)]
    spans += [(a, a + rng.choice([60, 1800, 5400, 200_000])) for a in (rng.randrange(0, 300_000, 1800) for _ in range(60))]
    at = lambda s: first + dt.timedelta(seconds=s)
    trips = [base_trip(tpep_pickup_datetime=at(a), tpep_dropoff_datetime=at(b), PULocationID=1 + i) for i, (a, b) in enumerate(spans)]
    got = {r["hour_start"]: r for r in jobs.occupied_cabs_by_hour(spark, write_inputs(scratch, SOURCE, trips)).collect()}
    assert len(got) == 2160
    for h in range(2160):
        start, end, r = 3600 * h, 3600 * (h + 1), got[at(3600 * h)]
        here = [(max(a, start), min(b, end)) for a, b in spans if a < end and b > start]
        peak = max((sum(a <= t < b for a, b in here) for t, _ in here), default=0)
        assert r["peak_trips"] == peak and abs(r["avg_trips"] - sum(b - a for a, b in here) / 3600) < 1e-9
        assert r["avg_trips"] <= r["peak_trips"]


def test_level_stretches_cost_least():
    rng = random.Random(5)
    for _ in range(40):
        n = rng.randint(2, 13)
        series = [rng.choice([0, 0, 5, 9]) + rng.randint(0, 1) for _ in range(n)]
        noise = sum((b - a) ** 2 for a, b in zip(series, series[1:])) / (2 * (n - 1))

        def cost(cuts):
            parts = [series[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            return sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + 2 * noise * len(cuts)

        options = [c for k in range(n) for c in itertools.combinations(range(1, n), k)
                   if all(b - a >= 3 for a, b in zip((0, *c), (*c, n))) or not c]
        best = min(options, key=lambda c: (round(cost(c), 9), len(c), c))
        assert [a for a, _ in level_stretches(series, least_days=3, penalty=2)][1:] == list(best)


def test_planted_shifts_are_found(spark, scratch):
    # Made-up zones: one rises on day 30 and falls on day 60, one stays level, one has a single trip.
    first = dt.datetime(2026, 1, 1, 9)
    daily = {4: lambda d: 3 + d % 2 + 20 * (30 <= d < 60), 5: lambda d: 4, 6: lambda d: int(d == 50)}
    trips = [base_trip(PULocationID=z, tpep_pickup_datetime=first + dt.timedelta(days=d, minutes=i),
                       tpep_dropoff_datetime=first + dt.timedelta(days=d, minutes=i + 5))
             for z, count in daily.items() for d in range(90) for i in range(count(d))]
    got = jobs.zone_demand_shifts(spark, write_inputs(scratch, SOURCE, trips)).orderBy("pickup_location_id", "start_date").collect()
    day = lambda d: first.date() + dt.timedelta(days=d)
    assert [(r[0], r[1], r[2]) for r in got] == [
        (4, day(0), day(29)), (4, day(30), day(59)), (4, day(60), day(89)), (5, day(0), day(89)), (6, day(0), day(89))]
    assert [r["change_trips"] for r in got] == [None, 20.0, -20.0, None, None] and got[3]["avg_daily_trips"] == 4


def test_surge_groups_equal_counts_over_all_subsets(spark):
    rng = random.Random(9)
    baskets = [sorted(rng.sample(range(6), rng.randint(1, 4))) for _ in range(60)]
    got = {tuple(r["zones"]): (r["hours"], r["lift"]) for r in frequent_groups(
        spark.createDataFrame([(b,) for b in baskets], "zones array<int>"), 0.1).collect()}
    share = lambda group: sum(set(group) <= set(b) for b in baskets)
    groups = [g for k in range(2, 7) for g in itertools.combinations(range(6), k) if share(g) >= 6]
    assert set(got) == set(groups)
    for g in groups:
        chance = 1.0
        for zone in g:
            chance *= share([zone]) / 60
        assert got[g][0] == share(g) and abs(got[g][1] - share(g) / 60 / chance) < 1e-9
