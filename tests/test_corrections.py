"""Withdrawn files, moved windows, restated revenue, resends and reversals, on delivered and made-up trips."""

import datetime as dt
import itertools
import os
import random
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from compare import diff
from conftest import DATA_DIR
from fareline import jobs
from fareline.operators.jitter import jitter_links
from fareline.plans.tables import TripInputs, TripTables
from fareline.sources.lookups import LookupFiles
from fareline.sources.trips import TripFiles
from fareline.sources.warehouse import Warehouse
from fareline.streaming import trips as streams
from rows import FEB, JAN, base_trip, write_inputs

SOURCE = f"{DATA_DIR}/sf0.001"
TABLES = (("trips_deduped", "deduped"), ("fct_trips", "fct"), ("trips_by_time", "trips_by_time"),
          ("revenue_by_pickup_zone", "revenue_by_pickup_zone"),
          ("payment_type_behavior", "payment_type_behavior"), ("tip_rate_by_time", "tip_rate_by_time"))
MINUTE = dt.timedelta(minutes=1)


def same(a, b):
    problem = diff([tuple(r) for r in a.select(*b.columns).collect()], [tuple(r) for r in b.collect()])
    assert not problem, problem


def stopping_at(step):
    """A Parquet writer that fails at its ``step``-th call."""
    calls, write = [], DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        calls.append(path)
        if len(calls) == step:
            raise RuntimeError("stopped")
        return write(self, path, *args, **kwargs)

    return parquet


def test_restatements_follow_from_each_other(spark):
    rows = jobs.revenue_restatements(spark, SOURCE).orderBy("pickup_date", "source_filename").collect()
    last = {}
    for r in rows:
        assert (r["trips_before"], r["revenue_before_usd"]) == last.get(r["pickup_date"], (0, 0))
        last[r["pickup_date"]] = (r["trips_after"], r["revenue_after_usd"])
    daily = jobs.trips_by_time(spark, SOURCE).groupBy("pickup_date").agg(F.sum("trip_count"), F.sum("total_revenue_usd"))
    assert {r[0]: (r[1], r[2]) for r in daily.collect()} == {d: v for d, v in last.items() if v[0]}


def test_resends_equal_brute_force(spark, scratch):
    # Made-up records held in the vehicle and sent several times, with jittered clocks, on one busy route.
    rng, start = random.Random(3), dt.datetime(2026, 1, 5, 10)
    trips = []
    for _ in range(150):
        pickup = start + dt.timedelta(milliseconds=rng.choice([0, 400, 999, 1000, 1400, 1999, 2300, 60_000]))
        dropoff = start + 9 * MINUTE + dt.timedelta(milliseconds=rng.choice([0, 300, 999, 1001, 1700]))
        trips.append(base_trip(tpep_pickup_datetime=pickup, tpep_dropoff_datetime=dropoff, VendorID=rng.choice([1, 2, None]),
                               store_and_fwd_flag=rng.choice(["Y", "Y", "N", None, "y"]), filename=rng.choice([JAN, FEB])))
    keys = [(t["filename"], t["tpep_pickup_datetime"], t["tpep_dropoff_datetime"]) for t in trips]
    held = sorted((i for i, t in enumerate(trips) if t["store_and_fwd_flag"] == "Y"), key=keys.__getitem__)
    second, expected = dt.timedelta(seconds=1), {}
    for t in trips:
        expected.setdefault((t["VendorID"], t["filename"]), [0, 0, 0, 0])[0] += 1
    for n, i in enumerate(held):
        before = [j for j in held[:n] if trips[j]["VendorID"] == trips[i]["VendorID"]
                  and abs(keys[j][1] - keys[i][1]) < second and abs(keys[j][2] - keys[i][2]) < second]
        counts = expected[trips[i]["VendorID"], trips[i]["filename"]]
        counts[1] += 1
        counts[2] += bool(before)
        counts[3] += bool(before) and all(keys[j][1:] != keys[i][1:] for j in before)
    got = jobs.store_and_fwd_resends(spark, write_inputs(scratch, SOURCE, trips)).collect()
    assert {(r[0], r[1]): list(r[2:6]) for r in got} == expected


def test_build_without_resends(spark):
    ordinary = TripTables.in_folder(spark, SOURCE)
    once = jobs.build_without_resends(spark, SOURCE)
    clusters = jobs.jitter_duplicate_clusters(spark, SOURCE)
    groups = clusters.select("vendor_id", "pickup_location_id", "dropoff_location_id", "cluster_first_pickup", "cluster_size").distinct()
    extra = groups.agg(F.sum(F.col("cluster_size") - 1)).first()[0]
    assert extra and once.count() == ordinary.fct.count() - extra
    assert jitter_links(once).count() == 0 and once.columns == ordinary.fct.columns
    assert once.join(ordinary.fct, "trip_surrogate_id", "left_anti").count() == 0


def test_reversals_are_matched_in_any_order_of_arrival(spark, scratch):
    table = pq.read_table(f"{SOURCE}/trips.parquet")
    back = pc.less(table.column("total_amount"), 0)
    parts = [table.filter(back), table.filter(pc.invert(back))]  # all reversals arrive before any charge, or after
    results = []
    for order in itertools.permutations(range(2)):
        folder = tempfile.mkdtemp(dir=scratch)
        os.makedirs(f"{folder}/current")
        inputs = TripInputs(TripFiles(current=(f"{folder}/current",)), LookupFiles.in_folder(SOURCE))
        warehouse = Warehouse(spark, f"{folder}/store")
        assert streams.stream_reversal_matches(spark, inputs, warehouse, f"{folder}/progress").count() == 0
        for n, i in enumerate(order):  # the stream restarts after each delivery
            pq.write_table(parts[i], f"{folder}/current/part-{n}.parquet")
            found = streams.stream_reversal_matches(spark, inputs, warehouse, f"{folder}/progress")
            assert (found.where("paired_rows > 0").count() > 0) == (n == 1)
        results.append(sorted(map(str, found.collect())))
        same(streams.reversal_matches(warehouse), found)
    assert results[0] == results[1] and results[0]


def test_column_profile_equals_exact_counts(spark, scratch):
    rows = {(r[0], r[1]): r for r in jobs.file_column_profile(spark, SOURCE).collect()}
    staged = TripTables.in_folder(spark, SOURCE).staged_trips
    names = [c for c in staged.columns if c != "source_filename"]
    exact = staged.groupBy("source_filename").agg(
        F.count("*"), *[x for c in names for x in (F.count(c), F.countDistinct(c), F.min(c).cast("string"), F.max(c).cast("string"))])
    for file, count, *values in exact.collect():
        for i, name in enumerate(names):
            known, distinct, least, most = values[4 * i:4 * i + 4]
            _, _, n, nulls, approx, low, high = rows.pop((file, name))
            assert (n, nulls, low, high) == (count, count - known, least, most) and abs(approx - distinct) <= 0.05 * distinct
    assert not rows
    # Made-up values in every form that the text of an end can take.
    moment = dt.datetime(2026, 1, 31, 8, 5)
    folder = write_inputs(scratch, SOURCE, [
        base_trip(tpep_pickup_datetime=moment, tpep_dropoff_datetime=moment + dt.timedelta(milliseconds=250), total_amount=-0.5,
                  trip_distance=12.0, store_and_fwd_flag=" y", cbd_congestion_fee=None),
        base_trip(tpep_pickup_datetime=moment, tpep_dropoff_datetime=moment, total_amount=0.0, trip_distance=3.0,
                  store_and_fwd_flag="é", passenger_count=12, cbd_congestion_fee=None)])
    ends = {r["column_name"]: (r["min_value"], r["max_value"]) for r in jobs.file_column_profile(spark, folder).collect()}
    assert ends["total_amount_usd"] == ("-0.50", "0.00") and ends["trip_distance_miles"] == ("3.00", "12.00")
    assert ends["passenger_count"] == ("1", "12") and ends["store_and_fwd_flag"] == (" y", "é")
    assert ends["dropoff_datetime"] == ("2026-01-31 08:05:00", "2026-01-31 08:05:00.25")
    assert ends["cbd_congestion_fee_usd"] == (None, None)


def test_reversals_by_hand(spark, scratch):
    # Made-up reversals: exact, of an older total, repeated, and with a null vendor.
    trips = [base_trip(), base_trip(total_amount=-24.0, fare_amount=-20.0), base_trip(total_amount=-24.0, fare_amount=-20.0, payment_type=4),
             base_trip(PULocationID=7, filename=JAN), base_trip(PULocationID=7, total_amount=30.0),
             base_trip(PULocationID=7, total_amount=-24.0, fare_amount=-20.0),
             base_trip(VendorID=None), base_trip(VendorID=None, total_amount=-24.0, fare_amount=-20.0)]
    got = jobs.reversed_charges(spark, write_inputs(scratch, SOURCE, trips)).collect()
    assert {(r["vendor_id"], r["pickup_location_id"], r["reversal_rows"]) for r in got} == {(1, 4, 2), (None, 4, 1)}
