"""Collapsing logged conversation snapshots and rendering what remains as chat text.

A chat service that logs the whole conversation after every turn stores each
conversation many times, ever longer.  Each turn gets a hash of everything up
to it; a conversation whose last hash is also an earlier one of a longer
conversation is a snapshot of that and is dropped, as are exact copies.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.sources.warehouse import Warehouse, shared_folder

PREFIX = ("position", "hash_a", "hash_b")


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, position, role, text, last, hash_a, hash_b): turns in order, with hashes of all up to each.

    Turns are ordered by turn (null first), then role and text; exactly
    repeated rows count once.  Turns without a conv_id belong to no
    conversation and are left out.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    known = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text")
    same = F.struct("turn", "role", "text").eqNullSafe(F.lag(F.struct("turn", "role", "text")).over(order))
    known = known.withColumn("repeated", same).where("NOT repeated").drop("repeated")
    placed = known.select("*", F.row_number().over(order).alias("position"), F.lead("conv_id").over(order).isNull().alias("last"))

    def rolling(salt: int) -> Column:
        # Position is part of each turn's hash, so the sum depends on the order of turns.
        own = F.xxhash64(F.lit(salt), "position", F.col("role").isNull(), "role", F.col("text").isNull(), "text")
        return F.sum(own.cast("decimal(20,0)")).over(order.rowsBetween(Window.unboundedPreceding, 0))

    return placed.select("conv_id", "position", "role", "text", "last", rolling(1).alias("hash_a"), rolling(2).alias("hash_b"))


def maximal_conversations(numbered: DataFrame) -> DataFrame:
    """(conv_id, n_turns, copies) of the conversations that no longer one begins with.

    ``numbered`` is as ``numbered_turns`` gives.  Of equal conversations the
    one with the least id stays, and ``copies`` counts them.
    """
    whole = numbered.where("last").groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    begun = numbered.where("NOT last").select(*PREFIX).distinct()
    return whole.join(begun, list(PREFIX), "left_anti").select("conv_id", F.col("position").alias("n_turns"), "copies")


def render_turn(role: Column, text: Column) -> Column:
    """A turn in ChatML; markers inside a text are broken up so that they can't end it."""
    plain = lambda c: F.replace(F.coalesce(c, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))
    return F.concat(F.lit("<|im_start|>"), plain(role), F.lit("\n"), plain(text), F.lit("<|im_end|>\n"))


def chat_texts(turns: DataFrame, segment_turns: int = 1000) -> DataFrame:
    """Maximal conversations as chat text: conv_id, segment, n_turns, copies, text.

    ``turns`` has conv_id, turn, role and text.  A conversation of more than
    ``segment_turns`` turns is given in several rows, numbered by ``segment``
    from 0, so that none outgrows a task.  Null roles and texts render empty.
    """
    spark = turns.sparkSession
    store = Warehouse(spark, f"{shared_folder(spark)}/conversations/{uuid.uuid4().hex}")
    numbered = store.write(numbered_turns(turns), "turns")
    kept = numbered.select("conv_id", "position", "role", "text").join(maximal_conversations(numbered), "conv_id")
    rendered = F.struct("position", render_turn(F.col("role"), F.col("text")).alias("text"))
    segment = F.floor((F.col("position") - 1) / segment_turns).cast("int")
    return kept.groupBy("conv_id", segment.alias("segment"), "n_turns", "copies").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(rendered)), lambda t: t["text"]), "").alias("text"))
