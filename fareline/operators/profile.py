"""Profiles of delivered files, column by column, to notice what changed between deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.calendar import wall_clock_micros
from fareline.sources.trips import STAGED_TRIP_COLUMNS

#: 2**14 registers keep the error of a distinct count below 1% nearly always.
SKETCH_BITS = 14


def _countable(name: str, kind: T.DataType) -> Column:
    """The value in a form that distinct-count sketches take."""
    if isinstance(kind, T.DecimalType):
        return (F.col(name) * 100).cast("long")
    return wall_clock_micros(name) if isinstance(kind, T.TimestampNTZType) else F.col(name)


def file_column_profile(staged: DataFrame) -> DataFrame:
    """Per delivered file and column: rows, nulls, distinct values (approximate) and both ends as text.

    All columns are profiled in one pass, by sketches and minima that merge,
    so a file of any size sends one row from each task.
    """
    columns = [(name, kind) for name, _, kind in STAGED_TRIP_COLUMNS if name != "source_filename"]
    of_file = staged.groupBy("source_filename").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[x for name, kind in columns for x in (
            F.count(name).alias(f"{name}_known"),
            F.hll_sketch_estimate(F.hll_sketch_agg(_countable(name, kind), F.lit(SKETCH_BITS))).alias(f"{name}_distinct"),
            F.min(name).alias(f"{name}_min"), F.max(name).alias(f"{name}_max"))])
    return of_file.select("source_filename", "row_count", F.inline(F.array(*[F.struct(
        F.lit(name).alias("column_name"), (F.col("row_count") - F.col(f"{name}_known")).alias("null_rows"),
        F.coalesce(F.col(f"{name}_distinct"), F.lit(0)).cast("double").alias("approx_distinct_values"),
        F.col(f"{name}_min").cast("string").alias("min_value"), F.col(f"{name}_max").cast("string").alias("max_value"))
        for name, _ in columns]))).select(
        "source_filename", "column_name", "row_count", "null_rows", "approx_distinct_values", "min_value", "max_value")
