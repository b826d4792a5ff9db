"""Numbering rows in the order of a whole-number key without bringing all of them to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cut(key: int, width: int) -> int:
    """What SQL's div gives: cut towards zero."""
    return abs(key) // width * (1 if key > 0 else -1)


def counted_before(counts: DataFrame, low: int, high: int, within: str | None = None, width: int = 1024) -> DataFrame:
    """``counts`` (key, n) with ``before``: the sum of n over all smaller keys.

    Keys are distinct and lie between ``low`` and ``high``; with ``within``,
    another column, sums are kept apart by its values (not null).  Sums are
    taken within ranges of ``width`` keys, and those of whole ranges are
    added from the same function applied to ranges.
    """
    group = [within] if within else []
    ranged = counts.withColumn("range", F.expr(f"key div {width}"))
    own = F.sum("n").over(Window.partitionBy(*group, "range").orderBy("key")) - F.col("n")
    first, last = cut(low, width), cut(high, width)
    if first == last:
        return ranged.withColumn("before", own).drop("range")
    sums = ranged.groupBy(*group, F.col("range").alias("key")).agg(F.sum("n").alias("n"))
    ahead = counted_before(sums, first, last, within, width).select(
        *group, F.col("key").alias("range"), F.col("before").alias("ahead"))
    return ranged.withColumn("own", own).join(ahead, [*group, "range"]).withColumn(
        "before", F.col("own") + F.col("ahead")).drop("range", "own", "ahead")


def key_range(rows: DataFrame, key: str) -> tuple[int, int]:
    """Least and greatest value of a column; 0 and 0 where there is none."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    return low or 0, high or 0
