"""Zone rank and jitter clusters checked against plain Python computations."""

import datetime as dt

import numpy as np

from conftest import DATA_DIR
from fareline import jobs
from fareline.plans.tables import TripTables
from rows import base_trip, write_inputs

FOLDER = f"{DATA_DIR}/sf0.001"


def test_pagerank_matches_power_iteration(spark):
    fct = TripTables.in_folder(spark, FOLDER).fct.select("pickup_location_id", "dropoff_location_id").toPandas()
    nodes = sorted(set(fct.pickup_location_id) | set(fct.dropoff_location_id))
    idx = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v in zip(fct.pickup_location_id, fct.dropoff_location_id):
        w[idx[u], idx[v]] += 1
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (r @ p + dangling / n)
    got = {row["location_id"]: row["flow_rank"] for row in jobs.zone_flow_rank(spark, FOLDER).collect()}
    assert set(got) == set(nodes)
    for z in nodes:
        assert abs(got[z] - r[idx[z]]) <= 1e-6 * r[idx[z]]


def _union_find_clusters(rows):
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, a in enumerate(rows):
        for j in range(i + 1, len(rows)):
            b = rows[j]
            if a[:3] == b[:3] and abs((a[3] - b[3]).total_seconds()) < 1 and abs((a[4] - b[4]).total_seconds()) < 1:
                parent[find(i)] = find(j)
    groups = {}
    for i in range(len(rows)):
        groups.setdefault(find(i), []).append(i)
    return [g for g in groups.values() if len(g) > 1]


def test_jitter_clusters_follow_chains(spark, scratch):
    t0 = dt.datetime(2026, 1, 5, 10, 0, 0)
    ms = dt.timedelta(milliseconds=1)
    # Made-up resends: a chain of three 700 ms apart (ends 1.4 s apart, still one
    # cluster), a pair whose dropoffs differ by 2 s (not linked), and a null vendor pair.
    trips = [
        base_trip(tpep_pickup_datetime=t0, tpep_dropoff_datetime=t0 + dt.timedelta(minutes=9)),
        base_trip(tpep_pickup_datetime=t0 + 700 * ms, tpep_dropoff_datetime=t0 + dt.timedelta(minutes=9) + 700 * ms),
        base_trip(tpep_pickup_datetime=t0 + 1400 * ms, tpep_dropoff_datetime=t0 + dt.timedelta(minutes=9) + 1400 * ms),
        base_trip(PULocationID=7, tpep_dropoff_datetime=t0 + dt.timedelta(minutes=9)),
        base_trip(PULocationID=7, tpep_pickup_datetime=t0 + 10 * ms, tpep_dropoff_datetime=t0 + dt.timedelta(minutes=9, seconds=2)),
        base_trip(VendorID=None, PULocationID=8),
        base_trip(VendorID=None, PULocationID=8, tpep_pickup_datetime=t0 + 999 * ms, tpep_dropoff_datetime=t0 + dt.timedelta(minutes=15) + 5 * ms),
    ]
    folder = write_inputs(scratch, FOLDER, trips)
    got = jobs.jitter_duplicate_clusters(spark, folder).collect()
    fct = TripTables.in_folder(spark, folder).fct.collect()
    rows = [(r["vendor_id"], r["pickup_location_id"], r["dropoff_location_id"], r["pickup_datetime"],
             r["dropoff_datetime"]) for r in fct]
    expected = {}
    for group in _union_find_clusters(rows):
        first = min(rows[i][3] for i in group)
        for i in group:
            expected[(rows[i][0], rows[i][3], rows[i][4], rows[i][1], rows[i][2])] = (first, len(group))
    actual = {(r["vendor_id"], r["pickup_datetime"], r["dropoff_datetime"], r["pickup_location_id"],
               r["dropoff_location_id"]): (r["cluster_first_pickup"], r["cluster_size"]) for r in got}
    assert actual == expected
    assert sorted(size for _, size in actual.values()) == [2, 2, 3, 3, 3]


def test_jitter_clusters_on_delivered_data(spark):
    folder = f"{DATA_DIR}/sf0.001"
    fct = TripTables.in_folder(spark, folder).fct.collect()
    rows = [(r["vendor_id"], r["pickup_location_id"], r["dropoff_location_id"], r["pickup_datetime"],
             r["dropoff_datetime"]) for r in fct]
    rows.sort(key=lambda r: (str(r[:3]), r[3]))
    expected = sum(len(g) for g in _union_find_clusters(rows))
    assert jobs.jitter_duplicate_clusters(spark, folder).count() == expected


def test_profile_clusters_cover_every_zone(spark):
    rows = jobs.zone_hourly_profile_clusters(spark, FOLDER).collect()
    zones = {r["pickup_location_id"] for r in TripTables.in_folder(spark, FOLDER).fct.select("pickup_location_id").distinct().collect()}
    assert {r["pickup_location_id"] for r in rows} == zones
    assert all(r["cluster"] is not None and r["distance_to_center"] >= 0 for r in rows)
