"""Incremental loads and streams end equal to the batch build, in any order and after restarts."""

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from compare import diff
from conftest import DATA_DIR
from fareline import jobs
from fareline.operators import audit, cleanse
from fareline.plans.tables import TripInputs, TripTables
from fareline.sources.lookups import LookupFiles
from fareline.sources.trips import TripFiles
from fareline.sources.warehouse import Warehouse
from fareline.streaming import trips as streams

SOURCE = f"{DATA_DIR}/sf0.001"
TABLES = (("trips_deduped", "deduped"), ("fct_trips", "fct"), ("trips_by_time", "trips_by_time"),
          ("revenue_by_pickup_zone", "revenue_by_pickup_zone"),
          ("payment_type_behavior", "payment_type_behavior"), ("tip_rate_by_time", "tip_rate_by_time"))


def same(a, b):
    problem = diff([tuple(r) for r in a.select(*b.columns).collect()], [tuple(r) for r in b.collect()])
    assert not problem, problem


def batch(spark):
    return TripTables.in_folder(spark, SOURCE)


def _landing(scratch):
    """Split the delivered trips into one file per source file, in per-layout folders."""
    os.makedirs(f"{scratch}/current")
    os.makedirs(f"{scratch}/legacy")
    cur = pq.read_table(f"{SOURCE}/trips.parquet")
    names = sorted(set(cur.column("filename").to_pylist()))
    parts = {n: cur.filter(pc.equal(cur.column("filename"), n)) for n in names}
    return parts, pq.read_table(f"{SOURCE}/trips_legacy.parquet")


def _inputs(scratch):
    return TripInputs(TripFiles(current=(f"{scratch}/current",), legacy=(f"{scratch}/legacy",)),
                      LookupFiles.in_folder(SOURCE))


def test_streams_resume_after_restart_and_equal_batch(spark, scratch):
    parts, legacy = _landing(scratch)
    names = sorted(parts)
    # First delivery: the latest file only, so later arrivals have smaller names.
    pq.write_table(parts[names[-1]], f"{scratch}/current/part-a.parquet")
    inputs = _inputs(scratch)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="fareline-stream-"))
    runs = {
        "upsert": lambda: streams.trip_stream_upsert(spark, inputs, wh),
        "hourly": lambda: streams.stream_trips_by_time(spark, inputs, Warehouse(spark, wh.root + "/h")),
        "zones": lambda: streams.stream_zone_hour_counts(spark, inputs, Warehouse(spark, wh.root + "/z")),
        "counts": lambda: streams.stream_quality_counts(spark, inputs, Warehouse(spark, wh.root + "/c")),
        "rejected": lambda: streams.stream_rejected_rows(spark, inputs, Warehouse(spark, wh.root + "/r")),
    }
    for run in runs.values():
        run()
    # Later deliveries, then the queries restart from their checkpoints.
    for i, name in enumerate(names[:-1]):
        pq.write_table(parts[name], f"{scratch}/current/part-b{i}.parquet")
    pq.write_table(legacy, f"{scratch}/legacy/part-c.parquet")
    results = {k: run() for k, run in runs.items()}
    full = TripTables(spark, inputs)
    same(results["upsert"], full.fct)
    same(results["hourly"], full.trips_by_time)
    same(results["rejected"], cleanse.rejected_trip_rows(full.staged_trips))
    same(results["counts"], audit.staged_file_counts(full.staged_trips))
    zone_rows = full.cleansed.groupBy("pickup_location_id").count().collect()
    assert sum(r["trip_count"] for r in results["zones"].collect()) == sum(r["count"] for r in zone_rows)
    # Running again with nothing new changes nothing.
    same(runs["upsert"](), full.fct)
    same(runs["rejected"](), cleanse.rejected_trip_rows(full.staged_trips))


@pytest.mark.parametrize("name", ["stream_quality_counts", "stream_rejected_rows", "stream_trips_by_time", "stream_zone_hour_counts",
                                  "trip_stream_upsert", "stream_reversal_matches"])
def test_streams_read_tables_that_are_folders_of_files(spark, scratch, name):
    for table in ("trips", "trips_legacy"):
        rows = pq.read_table(f"{SOURCE}/{table}.parquet")
        os.makedirs(f"{scratch}/{table}.parquet")
        for part, start in enumerate((0, len(rows) // 2)):
            pq.write_table(rows.slice(start, len(rows) // 2 + 1 if part else len(rows) // 2), f"{scratch}/{table}.parquet/part-{part}.parquet")
    for table in ("taxi_zones", "payment_types", "rate_codes"):
        shutil.copyfile(f"{SOURCE}/{table}.parquet", f"{scratch}/{table}.parquet")
    job = getattr(jobs, name)
    assert job(spark, SOURCE).count() > 0
    same(job(spark, scratch), job(spark, SOURCE))
