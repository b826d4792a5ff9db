"""Rows whose key matters elsewhere are found by hashes, so that only these are shuffled whole."""

import pytest
from pyspark.sql import functions as F

from conftest import DATA_DIR
from fareline.operators import corrections, dedupe, jitter, key_filter
from fareline.operators.key_filter import may_be_among, may_repeat
from fareline.operators.quality import key_checks
from fareline.plans.tables import TripTables
from test_plans import plan

FOLDER = f"{DATA_DIR}/sf0.001"


def test_rows_with_repeated_or_given_keys_are_found(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (2, None), (None, "a"), (3, "c"), (3, "c")], "x int, y string")
    found = lambda condition: sorted((r["x"] or 0, r["y"] or "") for r in rows.where(condition).collect())
    assert found(may_repeat(rows, ["x", "y"])) == [(2, ""), (2, ""), (3, "c"), (3, "c")]
    keys = spark.createDataFrame([(1, "b"), (None, "a"), (9, "z")], "x int, y string")
    assert found(may_be_among(keys, ["x", "y"])) == [(0, "a"), (1, "b")]
    assert found(may_be_among(keys.limit(0), ["x", "y"])) == []


def test_discards_and_collisions_shuffle_only_keys_that_may_repeat(spark):
    cleansed = TripTables.in_folder(spark, FOLDER).cleansed
    assert "getbit" in plan(dedupe.dedupe_discards(cleansed)) and "getbit" in plan(dedupe.key_collisions(cleansed))


def test_reversals_pick_the_trips_to_deduplicate(spark):
    assert "getbit" in plan(corrections.reversed_charges(TripTables.in_folder(spark, FOLDER).staged_trips))


def test_trips_far_from_any_other_are_left_out_before_the_shuffle(spark):
    second = 1_000_000
    trips = spark.createDataFrame([(1, "a", 0), (2, "b", 2 * second - 1), (3, "b", 2 * second), (4, "c", 9 * second)], "id int, route string, pu long")
    assert sorted(r["id"] for r in jitter._near_another(trips, second).collect()) == [2, 3]


def test_key_checks_of_stored_tables_count_nulls_and_repeats(spark):
    rows = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("c",), ("c",), ("c",)], "id string")
    checks = key_checks(rows, "made_up", "id", stored=True)
    assert "getbit" in plan(checks)
    assert {r["check_name"]: r["failures"] for r in checks.collect()} == {"not_null": 1, "unique": 2}


@pytest.mark.parametrize("table", ["enriched", "fct"])
def test_trips_with_a_key_of_their_own_are_not_sorted_by_it(spark, table):
    assert "getbit" in plan(getattr(TripTables.in_folder(spark, FOLDER), table))


def test_map_is_built_once_for_all_places(spark):
    rows = spark.createDataFrame([(1, "a")], "place int, value string")
    places = rows.agg(key_filter._at(F.map_from_entries(F.collect_list(F.struct("place", "value"))), 3).alias("values"))
    assert places.first()["values"] == [None, "a", None]
    assert "element_at(map_from_entries" not in places._jdf.queryExecution().optimizedPlan().toString()
