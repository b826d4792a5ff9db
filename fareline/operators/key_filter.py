"""Find the few rows whose key matters elsewhere, without shuffling the others.

Hashes of keys are marked in a bitmap of bounded size that every task gets.  A row
whose hash is not marked surely has no such key.  One that is marked may have it
by chance, so an exact step on the rows that are left must follow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The bitmap has BLOCKS * WORDS words of 64 bits: 8 MB when full.
BLOCKS = WORDS = 1024


def _at(values: Column, size: int) -> Column:
    """A map with keys below ``size`` as an array, null where it has no entry.

    The map is an argument of the outer function, as the inner one would build it anew for every entry.
    """
    places = F.sequence(F.lit(0), F.lit(size - 1))
    return F.transform(F.array(values), lambda found: F.transform(places, lambda i: F.element_at(found, i)))[0]


def _place(key_hash: Column) -> tuple[Column, Column, Column]:
    """Block, word and bit of a hash."""
    part = lambda shift, size: F.shiftright(key_hash, shift).bitwiseAND(F.lit(size - 1)).cast("int")
    return part(16, BLOCKS), part(6, WORDS), part(0, 64)


def _marked(hashes: DataFrame, columns: Sequence[str]) -> Column:
    block, word, bit = _place(F.col("key_hash"))
    entries = lambda key, value: F.map_from_entries(F.collect_list(F.struct(key, value)))
    bitmap = hashes.select(block.alias("block"), word.alias("word"), bit.alias("bit")).groupBy("block", "word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).groupBy("block").agg(
        _at(entries("word", "bits"), WORDS).alias("words")).agg(_at(entries("block", "words"), BLOCKS).alias("bitmap"))
    block, word, bit = _place(F.xxhash64(*columns))
    return F.coalesce(F.getbit(F.get(F.get(bitmap.scalar(), block), word), bit) == 1, F.lit(False))


def may_be_among(keys: DataFrame, columns: Sequence[str]) -> Column:
    """False for rows whose ``columns`` surely equal those of no row of ``keys`` (a null equals a null)."""
    return _marked(keys.select(F.xxhash64(*columns).alias("key_hash")), columns)


def may_repeat(rows: DataFrame, columns: Sequence[str]) -> Column:
    """False for rows of ``rows`` whose ``columns`` surely no other row shares (a null equals a null).

    Only a hash of each row is shuffled.
    """
    hashes = rows.groupBy(F.xxhash64(*columns).alias("key_hash")).agg(F.count(F.lit(1)).alias("n"))
    return _marked(hashes.where("n > 1"), columns)
