"""Parquet snapshots of the marts, and serving a mart with a snapshot fallback.

Snapshots let a dashboard run where the warehouse is not reachable: each mart
is copied to ``<folder>/<mart>`` and served from there when the warehouse
table is missing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fareline.sources.warehouse import Warehouse

EXPORT_SCHEMA = T.StructType([
    T.StructField("mart_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def export_marts(spark: SparkSession, marts: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write each mart as a Parquet snapshot named after it, replacing an older one.

    The writer creates the folder when it is missing.  Row counts come from
    the written files (Parquet footers), not from recomputing the mart.
    """
    folder = folder.rstrip("/")
    counts = []
    for name, mart in marts.items():
        path = f"{folder}/{name}"
        mart.write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, EXPORT_SCHEMA)


def read_mart(spark: SparkSession, name: str, warehouse: Warehouse, snapshot_folder: str) -> DataFrame:
    """The warehouse table when it was written, else its snapshot."""
    if warehouse.exists(name):
        return warehouse.read(name)
    return spark.read.parquet(f"{snapshot_folder.rstrip('/')}/{name}")
