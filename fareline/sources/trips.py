"""Read delivered trip files and stage them under canonical names and types.

Trip files arrive in two physical layouts (the current one and an older one
with double-typed codes, a lower-case airport fee column and no congestion
fee).  Each layout is read with its own declared schema, so no file footer
has to be sampled for inference and type drift between layouts never breaks
a merged read.  The layouts are then aligned by column name, ignoring case,
and unioned; a column one layout lacks becomes a typed null.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

# Staged column, raw column it comes from, staged type.
STAGED_TRIP_COLUMNS: tuple[tuple[str, str, T.DataType], ...] = (
    ("vendor_id", "VendorID", T.IntegerType()),
    ("pickup_datetime", "tpep_pickup_datetime", T.TimestampNTZType()),
    ("dropoff_datetime", "tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", "passenger_count", T.IntegerType()),
    ("trip_distance_miles", "trip_distance", MONEY),
    ("rate_code_id", "RatecodeID", T.IntegerType()),
    ("store_and_fwd_flag", "store_and_fwd_flag", T.StringType()),
    ("pickup_location_id", "PULocationID", T.IntegerType()),
    ("dropoff_location_id", "DOLocationID", T.IntegerType()),
    ("payment_type", "payment_type", T.IntegerType()),
    ("fare_amount_usd", "fare_amount", MONEY),
    ("extra_usd", "extra", MONEY),
    ("mta_tax_usd", "mta_tax", MONEY),
    ("tip_amount_usd", "tip_amount", MONEY),
    ("tolls_amount_usd", "tolls_amount", MONEY),
    ("improvement_surcharge_usd", "improvement_surcharge", MONEY),
    ("total_amount_usd", "total_amount", MONEY),
    ("congestion_surcharge_usd", "congestion_surcharge", MONEY),
    ("airport_fee_usd", "Airport_fee", MONEY),
    ("cbd_congestion_fee_usd", "cbd_congestion_fee", MONEY),
    ("source_filename", "filename", T.StringType()),
)

STAGED_TRIP_NAMES: tuple[str, ...] = tuple(c[0] for c in STAGED_TRIP_COLUMNS)
STAGED_TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, _, t in STAGED_TRIP_COLUMNS])

TRIP_KEY: tuple[str, ...] = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
)

MONEY_COLUMNS: tuple[str, ...] = (
    "fare_amount_usd",
    "extra_usd",
    "mta_tax_usd",
    "tip_amount_usd",
    "tolls_amount_usd",
    "improvement_surcharge_usd",
    "total_amount_usd",
    "congestion_surcharge_usd",
    "airport_fee_usd",
    "cbd_congestion_fee_usd",
)

_CHARGES = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
            "improvement_surcharge", "total_amount", "congestion_surcharge")


def _layout(code_type: T.DataType, airport_fee: str, with_cbd: bool) -> T.StructType:
    fields = [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", code_type),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", code_type),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
    ]
    fields += [T.StructField(c, T.DoubleType()) for c in _CHARGES]
    fields.append(T.StructField(airport_fee, T.DoubleType()))
    if with_cbd:
        fields.append(T.StructField("cbd_congestion_fee", T.DoubleType()))
    fields.append(T.StructField("filename", T.StringType()))
    return T.StructType(fields)


# Current delivery layout: integer codes, Airport_fee, cbd_congestion_fee.
CURRENT_LAYOUT = _layout(T.LongType(), "Airport_fee", with_cbd=True)
# Older delivery layout: passenger count and rate code as doubles, airport_fee, no CBD fee.
LEGACY_LAYOUT = _layout(T.DoubleType(), "airport_fee", with_cbd=False)


@dataclass(frozen=True)
class TripFiles:
    """Trip file paths (files, folders or globs) grouped by physical layout."""

    current: tuple[str, ...] = ()
    legacy: tuple[str, ...] = ()

    @classmethod
    def in_folder(cls, folder: str) -> TripFiles:
        """The trip tables of a folder holding one Parquet table per layout."""
        folder = folder.rstrip("/")
        return cls(current=(f"{folder}/trips.parquet",), legacy=(f"{folder}/trips_legacy.parquet",))


def _stage_column(raw: DataFrame) -> list[Column]:
    by_lower = {c.lower(): c for c in raw.columns}
    cols = []
    for name, raw_name, dtype in STAGED_TRIP_COLUMNS:
        src = by_lower.get(raw_name.lower())
        if src is None and name == "source_filename":
            # Files without an embedded name: take the path the scan reports.
            cols.append(F.col("_metadata.file_path").alias(name))
        elif src is None:
            cols.append(F.lit(None).cast(dtype).alias(name))
        elif name == "source_filename":
            # A declared column is null in files that lack it.
            cols.append(F.coalesce(F.col(f"`{src}`").cast(dtype), F.col("_metadata.file_path")).alias(name))
        else:
            cols.append(F.col(f"`{src}`").cast(dtype).alias(name))
    return cols


def stage_raw_trips(raw: DataFrame) -> DataFrame:
    """Rename and cast one raw layout to the staged schema; no row is dropped.

    Doubles become decimal(10,2) through Spark's cast, which rounds the
    double's decimal text half away from zero.
    """
    return raw.select(*_stage_column(raw))


def read_layout(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths)


def read_staged_trips(spark: SparkSession, files: TripFiles) -> DataFrame:
    """All delivered trip records as one staged table, both layouts aligned by name."""
    parts: list[DataFrame] = []
    if files.current:
        parts.append(stage_raw_trips(read_layout(spark, files.current, CURRENT_LAYOUT)))
    if files.legacy:
        parts.append(stage_raw_trips(read_layout(spark, files.legacy, LEGACY_LAYOUT)))
    if not parts:
        return spark.createDataFrame([], STAGED_TRIP_SCHEMA)
    return union_all(parts)


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
