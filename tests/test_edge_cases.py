"""Hand-computed cases: each builds its own made-up trips and checks one rule."""

import datetime as dt
from decimal import Decimal

import pytest

from conftest import DATA_DIR
from fareline import jobs
from rows import FEB, JAN, base_trip, write_inputs

LOOKUPS = f"{DATA_DIR}/sf0.001"
T = dt.datetime


def run(spark, scratch, job, current, legacy=()):
    folder = write_inputs(scratch, LOOKUPS, current, legacy)
    return [r.asDict() for r in getattr(jobs, job)(spark, folder).collect()]


def test_base_trip_derived_columns(spark, scratch):
    (row,) = run(spark, scratch, "trips_enriched", [base_trip()])
    assert row["trip_duration_minutes"] == 15
    assert row["average_speed_mph"] == 12.0
    assert row["tip_pct_of_fare"] == 20.0
    assert row["is_airport_trip"] is False
    assert row["is_cash_tip_unobservable"] is False
    (hour,) = run(spark, scratch, "trips_by_time", [base_trip()])
    assert hour["iso_week"] == 2 and hour["day_of_week"] == "Monday" and hour["is_weekend"] is False


@pytest.mark.parametrize("change", [
    {"tpep_pickup_datetime": T(2025, 12, 31, 23, 59, 59)},
    {"tpep_dropoff_datetime": T(2026, 4, 1)},
    {"tpep_dropoff_datetime": T(2026, 1, 5, 10, 0, 0)},
    {"trip_distance": -0.01},
    {"trip_distance": None},
    {"fare_amount": -10.01},
    {"fare_amount": None},
])
def test_cleansing_drops(spark, scratch, change):
    assert run(spark, scratch, "trips_cleansed", [base_trip(**change)]) == []


def test_dropoff_at_window_end_passes_range_check(spark, scratch):
    rows = run(spark, scratch, "out_of_range_timestamps", [base_trip(tpep_dropoff_datetime=T(2026, 4, 1))])
    assert {r["column_name"]: r["violating_rows"] for r in rows} == {"pickup_datetime": 0, "dropoff_datetime": 0}


def test_rejection_reasons_in_rule_order(spark, scratch):
    rows = run(spark, scratch, "rejected_trip_rows", [
        base_trip(tpep_pickup_datetime=T(2025, 12, 1), trip_distance=-1.0),
        base_trip(trip_distance=None, fare_amount=-20.0, PULocationID=5),
        base_trip(fare_amount=-10.5, PULocationID=6),
        base_trip(tpep_dropoff_datetime=T(2026, 1, 5, 10, 0, 0), PULocationID=7),
    ])
    assert sorted(r["reason"] for r in rows) == sorted(
        ["outside_window", "bad_distance", "fare_below_floor", "dropoff_not_after_pickup"])


@pytest.mark.parametrize("change,suspect", [
    ({"fare_amount": -10.0}, True),
    ({"fare_amount": 0.0}, False),
    ({"trip_distance": 100.0, "fare_amount": 1000.0, "passenger_count": 8}, False),
    ({"trip_distance": 100.01}, True),
    ({"fare_amount": 1000.01}, True),
    ({"passenger_count": 9}, True),
    ({"passenger_count": None}, False),
])
def test_suspect_bounds(spark, scratch, change, suspect):
    (row,) = run(spark, scratch, "trips_cleansed", [base_trip(**change)])
    assert row["is_suspect_row"] is suspect


def test_zero_fare_counts_but_not_in_tip_mean(spark, scratch):
    rows = run(spark, scratch, "payment_type_behavior", [
        base_trip(), base_trip(fare_amount=0.0, tip_amount=1.0, PULocationID=5)])
    (card,) = rows
    assert card["trip_count"] == 2
    assert card["avg_tip_pct"] == Decimal("20.00")


def test_minute_boundaries_and_speed(spark, scratch):
    rows = run(spark, scratch, "trip_duration_speed", [
        base_trip(tpep_pickup_datetime=T(2026, 1, 5, 10, 0, 59), tpep_dropoff_datetime=T(2026, 1, 5, 10, 1, 1)),
        base_trip(tpep_pickup_datetime=T(2026, 1, 5, 10, 0, 1), tpep_dropoff_datetime=T(2026, 1, 5, 10, 0, 59)),
    ])
    by_minutes = {r["trip_duration_minutes"]: r["average_speed_mph"] for r in rows}
    assert by_minutes == {1: 180.0, 0: None}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_daylight_saving_gap_in_any_session_zone(spark, scratch, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        trip = base_trip(tpep_pickup_datetime=T(2026, 3, 8, 2, 30, 10),
                         tpep_dropoff_datetime=T(2026, 3, 8, 3, 10, 0))
        (row,) = run(spark, scratch, "trips_enriched", [trip])
        assert row["trip_duration_minutes"] == 40
        assert row["pickup_datetime"] == T(2026, 3, 8, 2, 30, 10)
        (hour,) = run(spark, scratch, "tip_rate_by_time", [trip])
        assert (hour["hour_of_day"], hour["day_of_week_num"], hour["day_of_week"]) == (2, 0, "Sunday")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_exact_tip_percent_rounding(spark, scratch):
    (row,) = run(spark, scratch, "trip_tip_metrics", [base_trip(fare_amount=200.0, tip_amount=2.01)])
    assert row["tip_pct_of_fare"] == 1.01


def test_airport_flags(spark, scratch):
    rows = run(spark, scratch, "airport_trip_flags", [
        base_trip(PULocationID=132), base_trip(DOLocationID=138, PULocationID=5),
        base_trip(DOLocationID=1, PULocationID=6), base_trip(DOLocationID=999, PULocationID=7),
    ])
    flags = {r["pickup_location_id"]: r["is_airport_trip"] for r in rows}
    assert flags == {132: True, 5: True, 6: False, 7: False}


def test_null_codes_are_observed_and_pass_accepted_values(spark, scratch):
    trip = base_trip(passenger_count=None, RatecodeID=None, store_and_fwd_flag=None, payment_type=0)
    (row,) = run(spark, scratch, "trips_enriched", [trip])
    assert row["rate_code_label"] is None and row["is_cash_tip_unobservable"] is False
    assert run(spark, scratch, "accepted_value_violations", [trip]) == []


def test_unknown_codes_fail_accepted_values(spark, scratch):
    rows = run(spark, scratch, "accepted_value_violations", [
        base_trip(payment_type=7), base_trip(store_and_fwd_flag="y", PULocationID=5),
        base_trip(VendorID=3, PULocationID=6)])
    assert {(r["column_name"], r["value"], r["row_count"]) for r in rows} == {
        ("payment_type", "7", 1), ("store_and_fwd_flag", "y", 1), ("vendor_id", "3", 1)}


def test_later_file_wins_and_counts_one_collision(spark, scratch):
    trip = base_trip(filename=JAN)
    resend = base_trip(filename=FEB, tip_amount=5.0, total_amount=25.0)
    (row,) = run(spark, scratch, "trips_deduped", [resend], [trip])
    assert row["tip_amount_usd"] == Decimal("5.00") and row["source_filename"] == FEB
    (col,) = run(spark, scratch, "key_collisions", [resend], [trip])
    assert col["row_count"] == 2


def test_same_file_reversal_keeps_positive_total(spark, scratch):
    rows = run(spark, scratch, "trips_deduped", [base_trip(), base_trip(total_amount=-24.0)])
    assert [r["total_amount_usd"] for r in rows] == [Decimal("24.00")]


def test_suspect_later_copy_removes_trip_from_fact(spark, scratch):
    current = [base_trip(filename=FEB, passenger_count=9)]
    assert run(spark, scratch, "fct_trips", current, [base_trip(filename=JAN)]) == []


def test_millisecond_jitter_makes_two_trips(spark, scratch):
    jitter = base_trip(tpep_pickup_datetime=T(2026, 1, 5, 10, 0, 0, 1000))
    assert len(run(spark, scratch, "trips_deduped", [base_trip(), jitter])) == 2
    assert run(spark, scratch, "key_collisions", [base_trip(), jitter]) == []
    clusters = run(spark, scratch, "jitter_duplicate_clusters", [base_trip(), jitter])
    assert sorted(r["cluster_size"] for r in clusters) == [2, 2]


def test_negative_revenue_exemptions(spark, scratch):
    rows = run(spark, scratch, "negative_revenue_trips", [
        base_trip(total_amount=-1.0, payment_type=p, PULocationID=10 + i)
        for i, p in enumerate([1, 3, 4, 6, None])])
    assert [r["payment_type"] for r in rows] == [1]


def test_zero_tip_share_threshold(spark, scratch):
    def trips(zero):
        return [base_trip(PULocationID=100 + i, tip_amount=0.0 if i < zero else 2.0) for i in range(20)]
    assert run(spark, scratch, "zero_tip_card_share", trips(3)) == []
    assert run(spark, scratch, "zero_tip_card_share", trips(4)) == [{"total_cc_trips": 20, "zero_tip_cc_trips": 4}]


def test_legacy_layout_aligns_by_name(spark, scratch):
    rows = run(spark, scratch, "staged_trips", [base_trip()], [base_trip(filename=JAN, passenger_count=2.0)])
    legacy = [r for r in rows if r["source_filename"] == JAN][0]
    assert legacy["passenger_count"] == 2 and legacy["cbd_congestion_fee_usd"] is None
    assert legacy["airport_fee_usd"] == Decimal("0.00")


def test_money_rounds_half_away_from_its_decimal_text(spark, scratch):
    rows = run(spark, scratch, "staged_trips", [
        base_trip(fare_amount=26.375), base_trip(fare_amount=-13.805, PULocationID=5),
        base_trip(fare_amount=21.564999999999998, PULocationID=6)])
    fares = {r["pickup_location_id"]: r["fare_amount_usd"] for r in rows}
    assert fares == {4: Decimal("26.38"), 5: Decimal("-13.81"), 6: Decimal("21.56")}


def test_unknown_pickup_zone_is_kept_and_fails_relationship(spark, scratch):
    (row,) = run(spark, scratch, "fct_trips", [base_trip(PULocationID=999)])
    assert row["pickup_borough"] is None
    rows = run(spark, scratch, "orphan_zone_references", [base_trip(PULocationID=999)])
    assert rows == [{"role": "pickup", "location_id": 999, "row_count": 1}]


def test_full_build_blocks_tables_downstream_of_failed_check(spark, scratch):
    rows = run(spark, scratch, "full_build", [base_trip(PULocationID=999)])
    written = {r["table_name"]: r["written"] for r in rows}
    assert written["fct_trips"] is True
    assert not any(written[m] for m in ("trips_by_time", "revenue_by_pickup_zone",
                                        "payment_type_behavior", "tip_rate_by_time"))
    assert written["dim_zone"] and written["dim_date"]
