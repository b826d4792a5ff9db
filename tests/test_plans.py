"""Physical plan shape of the core build: pushdown, broadcasts, one dedupe shuffle, no Python."""

import re

from conftest import DATA_DIR
from fareline import jobs
from fareline.operators import dedupe
from fareline.plans.tables import TripTables

FOLDER = f"{DATA_DIR}/sf0.001"


def plan(df) -> str:
    # Jobs of this session may have persisted the same tables; look at the plan
    # Spark builds from the files, not at a cached copy.
    df.sparkSession.catalog.clearCache()
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan(spark):
    text = plan(TripTables.in_folder(spark, FOLDER).fct)
    assert "BroadcastHashJoin" in text and text.count("BroadcastHashJoin") == 4
    assert len(re.findall(r"Exchange hashpartitioning\(vendor_id", text)) == 1
    assert "SortMergeJoin" not in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)" in text
    assert "WindowGroupLimit" in text


def test_scan_prunes_columns(spark):
    text = plan(TripTables.in_folder(spark, FOLDER).staged_trips.select("pickup_location_id"))
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    scans = [s.replace(",_tmp_metadata_row_index:bigint", "") for s in scans]  # made by the reader, not in the files
    assert scans and all(s.split(":")[0] == "PULocationID" and s.count(":") == 1 for s in scans)


def test_range_partitioned_dedupe_needs_one_exchange(spark):
    t = TripTables.in_folder(spark, FOLDER)
    text = plan(dedupe.trips_deduped(t.cleansed, time_ranges=8))
    assert text.count("Exchange") == 1 and "rangepartitioning(pickup_datetime" in text


def test_marts_aggregate_partially(spark):
    text = plan(TripTables.in_folder(spark, FOLDER).revenue_by_pickup_zone)
    assert "partial_count" in text or "partial_sum" in text


def test_quality_report_deduplicates_trips_once(spark):
    assert "row_number" not in plan(jobs.quality_report(spark, FOLDER))
