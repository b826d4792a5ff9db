"""Row-multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("trips", "trips_legacy", "taxi_zones", "payment_types", "rate_codes")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, float_digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{float_digits}g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, int):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows, float_digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, float_digits) for v in r) for r in rows)


def diff(spark_rows, ref_rows, float_digits: int = 9, limit: int = 5) -> str:
    a, b = normalized(spark_rows, float_digits), normalized(ref_rows, float_digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"{sum(a.values())} spark rows vs {sum(b.values())} reference rows\n"
            f"only in spark: {only_a}\nonly in reference: {only_b}")
