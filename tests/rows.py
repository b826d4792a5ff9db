"""Builders for small hand-made trip files in both delivered layouts.

All trips here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

CURRENT_TYPES = {
    "VendorID": pa.int32(), "tpep_pickup_datetime": pa.timestamp("us"),
    "tpep_dropoff_datetime": pa.timestamp("us"), "passenger_count": pa.int64(),
    "trip_distance": pa.float64(), "RatecodeID": pa.int64(), "store_and_fwd_flag": pa.string(),
    "PULocationID": pa.int32(), "DOLocationID": pa.int32(), "payment_type": pa.int64(),
    "fare_amount": pa.float64(), "extra": pa.float64(), "mta_tax": pa.float64(),
    "tip_amount": pa.float64(), "tolls_amount": pa.float64(), "improvement_surcharge": pa.float64(),
    "total_amount": pa.float64(), "congestion_surcharge": pa.float64(), "Airport_fee": pa.float64(),
    "cbd_congestion_fee": pa.float64(), "filename": pa.string(),
}
LEGACY_TYPES = {k: v for k, v in CURRENT_TYPES.items() if k not in ("Airport_fee", "cbd_congestion_fee")}
LEGACY_TYPES["passenger_count"] = pa.float64()
LEGACY_TYPES["RatecodeID"] = pa.float64()
LEGACY_TYPES = {**{k: LEGACY_TYPES[k] for k in list(LEGACY_TYPES)[:-1]}, "airport_fee": pa.float64(),
                "filename": pa.string()}

JAN = "/landing/trips_2026-01.parquet"
FEB = "/landing/trips_2026-02.parquet"


def base_trip(**changes) -> dict:
    """A plain card trip on Monday 2026-01-05, 10:00 to 10:15, zone 4 to zone 56."""
    row = {
        "VendorID": 1, "tpep_pickup_datetime": dt.datetime(2026, 1, 5, 10, 0, 0),
        "tpep_dropoff_datetime": dt.datetime(2026, 1, 5, 10, 15, 0), "passenger_count": 1,
        "trip_distance": 3.0, "RatecodeID": 1, "store_and_fwd_flag": "N", "PULocationID": 4,
        "DOLocationID": 56, "payment_type": 1, "fare_amount": 20.0, "extra": 0.0, "mta_tax": 0.0,
        "tip_amount": 4.0, "tolls_amount": 0.0, "improvement_surcharge": 0.0, "total_amount": 24.0,
        "congestion_surcharge": 0.0, "Airport_fee": 0.0, "cbd_congestion_fee": 0.0, "filename": FEB,
    }
    row.update(changes)
    return row


def _table(rows: list[dict], types: dict) -> pa.Table:
    cols = {}
    for name, typ in types.items():
        src = "Airport_fee" if name == "airport_fee" else name
        cols[name] = pa.array([r.get(src) for r in rows], type=typ)
    return pa.table(cols)


def write_inputs(folder: str, lookups_from: str, current: list[dict], legacy: list[dict] = ()) -> str:
    """Write trips in both layouts plus copies of the three lookups into ``folder``."""
    pq.write_table(_table(list(current), CURRENT_TYPES), f"{folder}/trips.parquet")
    legacy_rows = [dict(r, filename=r.get("filename", JAN)) for r in legacy]
    pq.write_table(_table(legacy_rows, LEGACY_TYPES), f"{folder}/trips_legacy.parquet")
    for name in ("taxi_zones", "payment_types", "rate_codes"):
        shutil.copyfile(f"{lookups_from}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder
