"""Fixity audit of web archives: where does a replica differ from the original?

Every archive has a Merkle tree.  Its leaves are the digests of the records,
its lowest nodes cover ranges of offsets, and each node above covers a fixed
number of ranges.  Replicas are compared at their roots, and only branches
below a mismatch are followed down to the records.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.sources.warehouse import Warehouse, shared_folder


@dataclass
class MerkleForest:
    """Trees of many archives: ``records`` and, from the lowest level to the roots, ``levels`` of nodes."""

    records: DataFrame
    levels: list[DataFrame]


def _joined(*columns: str):
    """One digest over the columns of a node's children, in the order of their places."""
    return F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*columns))),
                                           lambda c: F.concat_ws(":", *[c[x] for x in columns])), ","), 256)


def merkle_forest(records: DataFrame, top: int, span: int, fanout: int) -> MerkleForest:
    """Hashes records (archive, offset, record) into trees of ``top`` levels above the ranges of ``span`` bytes.

    Records without an archive or offset can't be located and are left out;
    exactly repeated records count once, and a null record differs from an
    empty one.
    """
    spark = records.sparkSession
    store = Warehouse(spark, f"{shared_folder(spark)}/fixity/{uuid.uuid4().hex}")
    leaves = records.where("archive IS NOT NULL AND offset IS NOT NULL").select(
        "archive", "offset", F.coalesce(F.sha2(F.col("record").cast("binary"), 256), F.lit("null")).alias("digest"))
    leaves = store.write(leaves.distinct(), "records")
    nodes = leaves.groupBy("archive", F.expr(f"offset div {span}").alias("node")).agg(_joined("offset", "digest").alias("digest"))
    levels = [store.write(nodes, "level-0")]
    for level in range(1, top + 1):
        nodes = levels[-1].withColumnRenamed("node", "child").groupBy(
            "archive", F.expr(f"child div {fanout}").alias("node")).agg(_joined("child", "digest").alias("digest"))
        levels.append(store.write(nodes, f"level-{level}"))
    return MerkleForest(leaves, levels)


def _differing(a: DataFrame, b: DataFrame, place: str) -> DataFrame:
    """Places whose digests differ, or that only one side has: archive, place, expected, found."""
    both = a.withColumnRenamed("digest", "expected").join(
        b.withColumnRenamed("digest", "found"), ["archive", place], "full_outer")
    return both.where(~F.col("expected").eqNullSafe(F.col("found")))


def audit_replica(original: DataFrame, replica: DataFrame, span: int = 1 << 20, fanout: int = 16) -> DataFrame:
    """The records in which a replica differs: archive, offset, status, expected, found.

    Both sides have archive, offset and record (text or bytes).  status is
    changed, missing (from the replica) or extra; expected and found are
    SHA-256 digests.  Equal replicas give no rows.
    """
    furthest = original.select("offset").union(replica.select("offset")).agg(F.max("offset")).first()[0] or 0
    top = 0
    while furthest // (span * fanout ** top) > 0:
        top += 1
    ours, theirs = merkle_forest(original, top, span, fanout), merkle_forest(replica, top, span, fanout)
    bad = _differing(ours.levels[top], theirs.levels[top], "node").select("archive", "node")
    for level in range(top - 1, -1, -1):
        below = [f.levels[level].withColumn("parent", F.expr(f"node div {fanout}")).join(
            bad.withColumnRenamed("node", "parent"), ["archive", "parent"], "left_semi").drop("parent")
            for f in (ours, theirs)]
        bad = _differing(*below, "node").select("archive", "node")
    suspects = [f.records.withColumn("node", F.expr(f"offset div {span}")).join(
        bad, ["archive", "node"], "left_semi").groupBy("archive", "offset").agg(
        F.array_join(F.array_sort(F.collect_list("digest")), "+").alias("digest")) for f in (ours, theirs)]
    status = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed")
    return _differing(*suspects, "offset").select("archive", "offset", status.alias("status"), "expected", "found")
