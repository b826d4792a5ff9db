"""Per-file accounting of how delivered records fare through the build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.config import DEFAULT_CONFIG, BuildConfig
from fareline.operators.cleanse import (
    cleansed_condition,
    in_window_condition,
    suspect_condition,
)


def staged_file_counts(staged: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw, out-of-window, invalid, cleansed and suspect record counts per source file.

    One pass over the staged records; the partial aggregate keeps one row of
    counters per file and task.
    """
    in_window = in_window_condition(cfg)
    cleansed = cleansed_condition(cfg)
    return staged.groupBy("source_filename").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~in_window).alias("out_of_window_rows"),
        F.count_if(in_window & ~cleansed).alias("invalid_rows"),
        F.count_if(cleansed).alias("cleansed_rows"),
        F.count_if(cleansed & suspect_condition(cfg)).alias("suspect_rows"),
    )


def file_load_summary(staged: DataFrame, deduped: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per delivered file, the rows surviving each stage from raw records to the fact."""
    kept = deduped.groupBy("source_filename").agg(
        F.count(F.lit(1)).alias("deduped_rows"),
        F.count_if(~F.col("is_suspect_row")).alias("fact_rows"),
    )
    counts = staged_file_counts(staged, cfg)
    joined = counts.join(kept, counts["source_filename"].eqNullSafe(kept["source_filename"]), "left")
    return joined.select(
        counts["source_filename"], "raw_rows", "out_of_window_rows", "invalid_rows",
        "cleansed_rows", "suspect_rows",
        F.coalesce(F.col("deduped_rows"), F.lit(0)).alias("deduped_rows"),
        F.coalesce(F.col("fact_rows"), F.lit(0)).alias("fact_rows"),
    )
