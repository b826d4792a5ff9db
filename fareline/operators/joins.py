"""Lookup joins that broadcast only a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when the frame holds at most ``max_rows`` rows.

    Counting stops after ``max_rows + 1`` rows, so the check stays cheap even
    when a lookup turns out to be large.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast for a lookup proven small; otherwise let Spark plan a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def lookup_join(facts: DataFrame, lookup: DataFrame, on: str, max_rows: int | None = None) -> DataFrame:
    """Many-to-one left join on a column both sides name ``on``.

    Every fact row is kept once (the lookup key is unique, which the lookup key
    checks assert); unmatched or null keys give null labels.  With
    ``max_rows`` the lookup is size-checked and broadcast here; without it the
    caller has already decided how the lookup is distributed.
    """
    side = lookup if max_rows is None else sized_broadcast(lookup, max_rows)
    return facts.join(side, on=on, how="left")
