"""Deduplication of trip records by trip key.

Trips have no natural key: the same trip can arrive as exact repeats inside a
file, again in a later file with corrected amounts, or as a reversal copy with
negated amounts.  The trip key is (vendor, pickup time, dropoff time, pickup
zone, dropoff zone); per key one record is kept, chosen by a total order so the
result is the same on every run and every partitioning:

1. the greatest ``source_filename`` (the latest delivery wins),
2. a plausible record before a suspect one,
3. the greater ``total_amount_usd``,
4. every remaining column ascending, nulls last.

The key is nearly unique, so records whose key surely occurs once are kept as
they are.  Spark hash-partitions only the others by the key (nulls group
together), sorts within each partition and keeps the first row; with
``row_number() == 1`` Catalyst plans a ``WindowGroupLimit`` that already drops
losers before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.keys import surrogate_key
from fareline.operators.key_filter import may_repeat
from fareline.sources.trips import STAGED_TRIP_NAMES, TRIP_KEY

_FIRST_ORDER = ("source_filename", "is_suspect_row", "total_amount_usd")


def winner_order() -> list[Column]:
    """The total order that picks the kept record of a trip key."""
    rest = [c for c in STAGED_TRIP_NAMES if c not in TRIP_KEY and c not in _FIRST_ORDER]
    return [
        F.col("source_filename").desc_nulls_last(),
        F.col("is_suspect_row").asc_nulls_last(),
        F.col("total_amount_usd").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in rest],
    ]


def key_window() -> Window:
    return Window.partitionBy(*TRIP_KEY).orderBy(*winner_order())


def kept_copies(cleansed: DataFrame) -> DataFrame:
    """The record that stays of each trip key; all records are shuffled but further copies in a task."""
    return cleansed.withColumn("_rank", F.row_number().over(key_window())).where(F.col("_rank") == 1).drop("_rank")


def with_ids(trips: DataFrame) -> DataFrame:
    """Trips with ``trip_surrogate_id`` as their first column, made from the trip key."""
    return trips.select(surrogate_key(TRIP_KEY).alias("trip_surrogate_id"), *[c for c in trips.columns if c != "trip_surrogate_id"])


def trips_deduped(cleansed: DataFrame, time_ranges: int | None = None) -> DataFrame:
    """One record per trip key, the latest delivery winning, with ``trip_surrogate_id``.

    By default only records whose key may occur more than once are shuffled
    by it.  Before that only the first row per key is kept within each task (a
    partial ``WindowGroupLimit``), so a key repeated millions of times sends one
    row per task.  With ``time_ranges`` all records are instead range-partitioned
    by pickup time into that many parts: that single exchange also serves the
    key window (the pickup time is part of the key) and each output part
    covers a stretch of time, but copies are no longer collapsed before the
    shuffle, so use it only where keys are not heavily repeated.
    """
    if time_ranges:
        kept = kept_copies(cleansed.repartitionByRange(time_ranges, "pickup_datetime"))
    else:
        repeats = may_repeat(cleansed, TRIP_KEY)
        kept = cleansed.where(~repeats).union(kept_copies(cleansed.where(repeats)))
    return with_ids(kept)


def dedupe_discards(cleansed: DataFrame) -> DataFrame:
    """Every cleansed record deduplication drops, with the file of the copy it kept.

    Only records whose key may occur more than once are looked at.
    Equal records are counted before any shuffle, and so are the losers of a
    key, so a record repeated many times is not gathered in one task.
    """
    cols = cleansed.columns
    cleansed = cleansed.where(may_repeat(cleansed, TRIP_KEY))
    variants = cleansed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    winners = kept_copies(cleansed).select(
        F.struct(*TRIP_KEY).alias("_key"), F.struct(*cols).alias("_kept"))
    met = variants.withColumn("_key", F.struct(*TRIP_KEY)).join(winners, "_key")
    dropped = F.col("_copies") - F.struct(*cols).eqNullSafe(F.col("_kept")).cast("long")
    return met.where(dropped > 0).select(
        *cols, F.col("_kept.source_filename").alias("kept_source_filename"),
        F.explode(F.sequence(F.lit(1), dropped)).alias("_copy")).drop("_copy")


def key_collisions(cleansed: DataFrame) -> DataFrame:
    """Trip keys held by more than one cleansed record, with their record counts.

    A ``groupBy`` on the key, of the records whose key may occur more than once:
    the partial aggregate collapses repeats on the map side before the shuffle.
    """
    return (
        cleansed.where(may_repeat(cleansed, TRIP_KEY)).groupBy(*TRIP_KEY)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )
