"""Read and stage the three small lookups: zones, payment codes and rate codes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ZONE_LAYOUT = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])
PAYMENT_TYPE_LAYOUT = T.StructType([
    T.StructField("payment_type_code", T.IntegerType()),
    T.StructField("payment_type_label", T.StringType()),
])
RATE_CODE_LAYOUT = T.StructType([
    T.StructField("rate_code_id", T.IntegerType()),
    T.StructField("rate_code_label", T.StringType()),
])


@dataclass(frozen=True)
class LookupFiles:
    zones: str
    payment_types: str
    rate_codes: str

    @classmethod
    def in_folder(cls, folder: str) -> LookupFiles:
        folder = folder.rstrip("/")
        return cls(
            zones=f"{folder}/taxi_zones.parquet",
            payment_types=f"{folder}/payment_types.parquet",
            rate_codes=f"{folder}/rate_codes.parquet",
        )


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if path.lower().endswith(".csv"):
        # Quoted, headered CSV; texts such as 'N/A' must stay values, so no null token is set.
        return spark.read.csv(path, header=True, schema=schema, nullValue=None, emptyValue="")
    return spark.read.schema(schema).parquet(path)


def read_payment_types(spark: SparkSession, files: LookupFiles) -> DataFrame:
    """The payment code list as delivered."""
    return _read(spark, files.payment_types, PAYMENT_TYPE_LAYOUT)


def read_rate_codes(spark: SparkSession, files: LookupFiles) -> DataFrame:
    """The rate code list as delivered."""
    return _read(spark, files.rate_codes, RATE_CODE_LAYOUT)


def stage_zones(raw: DataFrame) -> DataFrame:
    """Zone lookup under canonical names; texts are copied unchanged."""
    return raw.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone_name"),
        F.col("service_zone"),
    )


def stage_payment_types(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("payment_type_code").cast("int").alias("payment_type"),
        F.col("payment_type_label"),
    )


def stage_rate_codes(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("rate_code_id").cast("int").alias("rate_code_id"),
        F.col("rate_code_label"),
    )


def read_staged_zones(spark: SparkSession, files: LookupFiles) -> DataFrame:
    return stage_zones(_read(spark, files.zones, ZONE_LAYOUT))


def read_staged_payment_types(spark: SparkSession, files: LookupFiles) -> DataFrame:
    return stage_payment_types(read_payment_types(spark, files))


def read_staged_rate_codes(spark: SparkSession, files: LookupFiles) -> DataFrame:
    return stage_rate_codes(read_rate_codes(spark, files))
