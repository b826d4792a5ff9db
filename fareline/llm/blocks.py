"""Linking similar items: comparing candidate groups of any size in blocks, and grouping by the links found.

Items are told apart by ``key``, a digest of what is compared, so equal items
are compared once and counted by their copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.components import connected_components, with_least


def with_size(rows: DataFrame, group: str, key: str) -> DataFrame:
    """``rows`` with ``size``, the number of rows of their group.

    The sizes of the thousand largest groups are broadcast and their rows
    spread by ``key``, so that no task gets the whole of a large group.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    largest = sizes.orderBy(F.desc("_size")).limit(1000).select(group, F.col("_size").alias("_known"))
    marked = rows.join(F.broadcast(largest), group, "left").withColumn(
        "_spread", F.when(F.col("_known").isNull(), F.xxhash64(group)).otherwise(F.xxhash64(key)))
    others = sizes.select(group, "_size", F.xxhash64(group).alias("_spread"))
    return marked.join(others, [group, "_spread"], "left").select(
        *rows.columns, F.coalesce("_known", "_size").alias("size"))


def block_pairs(members: DataFrame) -> DataFrame:
    """``members`` once for each pair of blocks of its group that it takes part in.

    Members of a group are dealt to its ``blocks`` by a hash of ``key``.  Adds
    ``block``, this member's own, and ``left`` <= ``right``, the pair of
    blocks: any two members of a group meet in exactly one pair of blocks.
    """
    dealt = members.withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    every = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(
        F.least("block", o).alias("left"), F.greatest("block", o).alias("right")))
    return dealt.select("*", F.inline(every)).drop("blocks")


def found_links(keys: pa.Array, linked: np.ndarray, copies: np.ndarray, counted: np.ndarray) -> pa.Table:
    """The links of a block pair as rows (key, other, links).

    Each of the ``counted`` rows gives the number of items it links with;
    further rows name as many pairs as it takes to connect what is linked.
    """
    weights = copies.astype(np.float64)
    links = np.zeros(len(linked), np.int64)
    for at in range(0, len(linked), 1000):  # a product turns the matrix to doubles, so not all at once
        links[at:at + 1000] = linked[at:at + 1000] @ weights
    links[~counted] = 0
    some = np.flatnonzero(links)
    a, b = spanning_links(linked)
    return pa.table({
        "key": keys.take(pa.array(np.concatenate([some, a]))),
        "other": keys.take(pa.array(np.concatenate([some, b]))),
        "links": np.concatenate([links[some], np.zeros(len(a), np.int64)])})


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect the same rows as a symmetric matrix of links does, fewer than it has rows."""
    free, a, b = linked.any(axis=1), [], []
    for root in range(len(linked)):
        if not free[root]:
            continue
        free[root], ahead = False, [root]
        while ahead:
            at = ahead.pop()
            new = np.flatnonzero(linked[at] & free)
            free[new] = False
            a += [at] * len(new)
            b += new.tolist()
            ahead += new.tolist()
    return np.array(a, np.int64), np.array(b, np.int64)


def group_by_links(items: DataFrame, compared: DataFrame) -> DataFrame:
    """``items`` (id, key and others) with n_links, group_id and component instead of key.

    ``compared`` has rows (key, other, links) as ``found_links`` gives.  Items
    with equal keys are linked with each other; a null key links with nothing.
    group_id is the least id that links lead to.  component tells groups apart
    where an id is repeated; it is null where the key is.
    """
    columns = [c for c in items.columns if c != "key"]
    classes = items.where("key IS NOT NULL").groupBy("key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("least"))
    groups = connected_components(compared.where("key != other").select(
        F.col("key").alias("a"), F.col("other").alias("b"))).withColumnRenamed("id", "key")
    links = compared.groupBy("key").agg(F.sum("links").alias("links"))
    found = classes.join(groups, "key", "left").join(links, "key", "left").select(
        "key", "least", F.coalesce("component", "key").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).cast("long").alias("n_links"))
    grouped = with_least(found.withColumnRenamed("least", "first"), "component", "first")
    linked = items.where("key IS NOT NULL").join(
        grouped.select("key", "n_links", F.col("least").alias("group_id"), "component"), "key")
    alone = items.where("key IS NULL").select(
        *columns, F.lit(0).cast("long").alias("n_links"), F.col("id").alias("group_id"), F.col("key").alias("component"))
    return linked.select(*columns, "n_links", "group_id", "component").union(alone)
