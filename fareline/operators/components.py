"""Connected components of a link table, in few rounds whatever the chain length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.sources.warehouse import shared_folder


def with_least(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``rows`` with ``least``, the least ``value`` of their group.

    A plain join back to the groups would send a whole group to one task.  Here
    the thousand largest groups are broadcast, and their rows are spread; any
    other group has less than a thousandth of all rows.  ``group`` isn't null.
    """
    groups = rows.groupBy(group).agg(F.min(value).alias("_least"), F.count(F.lit(1)).alias("_rows"))
    largest = groups.orderBy(F.desc("_rows")).limit(1000).select(group, F.col("_least").alias("_known"))
    # Other rows meet their group under its own hash, those of the largest groups go anywhere.
    marked = rows.join(F.broadcast(largest), group, "left").withColumn(
        "_spread", F.when(F.col("_known").isNull(), F.xxhash64(group)).otherwise(F.xxhash64(value)))
    others = groups.select(group, "_least", F.xxhash64(group).alias("_spread"))
    return marked.join(others, [group, "_spread"], "left").select(
        *rows.columns, F.coalesce("_known", "_least").alias("least"))


def _state(edges: DataFrame) -> tuple[int, object]:
    row = edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))
    ).first()
    return row[0], row[1]


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); component is its least reachable id.

    Each round hangs every neighbour of a node below the least of them, first
    the greater neighbours and then the lesser ones, so paths shorten by a
    constant factor and a chain of n links needs about log(n) rounds.  It ends
    only when nothing changes.  Links with a null end are ignored; a link of
    an id with itself keeps that id as its own component.
    """
    shared_folder(links.sparkSession)
    known = links.where("a IS NOT NULL AND b IS NOT NULL")
    edges = known.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("root", "node"))
        greater = with_least(both, "node", "root").where("root > node").select(
            F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct().checkpoint()
        edges = with_least(greater, "node", "root").select(
            F.explode(F.array(F.struct(F.col("node"), F.col("least").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("e")
        ).select("e.*").where("node != root").distinct().checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("root").alias("id"), F.col("root").alias("component"))
    alone = known.where("a = b").select(F.col("a").alias("id"), F.col("a").alias("component"))
    found = edges.select(F.col("node").alias("id"), F.col("root").alias("component"))
    return found.union(roots).union(alone).groupBy("id").agg(F.min("component").alias("component"))
