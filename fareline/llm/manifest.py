"""A Merkle manifest of a dataset: one root that any change of any row changes, and a proof for each row.

The rows of a tree, in order, are its leaves.  They are cut into aligned
blocks, whose trees are reduced one by one; the roots of blocks are the leaves
of the tree above, and so on up to the root.  On the way back each block is
cogrouped with the nodes outside it that its leaves need, so a proof is put
together and checked where its leaf is.
"""

from __future__ import annotations

import hashlib
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from fareline.llm.ordering import counted_before, cut, key_range
from fareline.sources.warehouse import Warehouse, shared_folder

#: Levels of a block: it has 2**10 leaves, a power of two, so that a block is a whole subtree.
BLOCK_LEVELS = 10
BLOCKS_TYPE = "tree string, place long, digest string"
PATHS_TYPE = "tree string, place long, siblings array<string>, top string"
PROOFS_TYPE = "id string, digest string, subroot string, root string, proof array<string>, folded_root string"
FIRST, SECOND, ALONE = "<", ">", "-"  # where a sibling stands, written before its digest


def joined(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """SHA-256 over values, each written with its length so that no two rows read the same."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in text]), 256)


def subtree(digests: list[str], least_height: int) -> tuple[list[list[str]], str]:
    """The siblings of each leaf from the lowest level up, and the root of the block.

    The first block of a tree ends where one node is left, which is early only
    if it is the whole tree.  Others are reduced over all their levels, given
    as ``least_height``, even if they aren't full.
    """
    siblings, level, height = [[] for _ in digests], digests, 0
    while len(level) > 1 or height < least_height:
        marked = [(SECOND if i % 2 == 0 else FIRST) + level[i ^ 1] if i ^ 1 < len(level) else ALONE
                  for i in range(len(level))]
        for i, own in enumerate(siblings):
            own.append(marked[i >> height])
        level = [joined(*level[i:i + 2]) for i in range(0, len(level), 2)]
        height += 1
    return siblings, level[0]


def folded(digest: str, siblings: list[str]) -> str:
    """The root that a leaf and its siblings lead to."""
    for s in siblings:
        # A node that stands alone is hashed by itself, its sibling being empty.
        digest = joined(s[1:], digest) if s[0] == FIRST else joined(digest, s[1:])
    return digest


def _in_blocks(nodes: DataFrame, levels: int, *columns: Column | str) -> GroupedData:
    return nodes.select(
        "tree", F.expr(f"place div {1 << levels}").alias("block"), "place", "digest", *columns).groupBy("tree", "block")


def _block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    def reduce(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        _, root = subtree(block.sort_values("place")["digest"].tolist(), levels if key[1] else 0)
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "digest": [root]})

    return _in_blocks(nodes, levels).applyInPandas(reduce, BLOCKS_TYPE)


def paths(nodes: DataFrame, last: int, levels: int = BLOCK_LEVELS) -> DataFrame:
    """For each node (tree, place, digest): its siblings up to the root of its tree, and that root as ``top``.

    Places count from 0 in each tree; ``last`` is the greatest of all.
    """
    if not last:
        return nodes.select("tree", "place", F.array().cast("array<string>").alias("siblings"), F.col("digest").alias("top"))

    def extend(key: tuple, block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        siblings, _ = subtree(block["digest"].tolist(), levels if key[1] else 0)
        outer, top = list(above["siblings"].iloc[0]), above["top"].iloc[0]
        return pd.DataFrame({"tree": key[0], "place": block["place"], "siblings": [s + outer for s in siblings], "top": top})

    above = paths(_block_roots(nodes, levels), last >> levels, levels).withColumnRenamed("place", "block")
    return _in_blocks(nodes, levels).cogroup(above.groupBy("tree", "block")).applyInPandas(extend, PATHS_TYPE)


def ordered_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, id, digest and others) with ``place``, from 0 in each tree, by id and digest; null ids first."""
    low, high = key_range(leaves, "id")
    keyed = leaves.withColumn("key", F.expr(f"coalesce(id, {low}L) div 1024"))
    counts = keyed.groupBy("tree", "key").agg(F.count(F.lit(1)).alias("n"))
    before = counted_before(counts, cut(low, 1024), cut(high, 1024), within="tree").drop("n")
    near = Window.partitionBy("tree", "key").orderBy("id", "digest")
    return keyed.withColumn("nth", F.row_number().over(near)).join(before, ["tree", "key"]).withColumn(
        "place", F.col("before") + F.col("nth") - 1).drop("key", "nth", "before")


def prove(leaves: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """A proof for each leaf: id, digest, subroot, root, proof, folded_root.

    ``leaves`` has tree (not null), id, digest and presented, the digest that
    someone claims for the row (null: the same).  ``subroot`` is the root of
    the leaf's tree and ``root`` that of all trees, in the order of their
    names.  ``proof`` has the siblings from the leaf to the root, and
    ``folded_root`` is where they lead from the presented digest: to ``root``
    only if that is right.  The trees are few enough to be numbered in one
    task, their leaves are not: these are handled in blocks of ``levels``.
    """
    spark = leaves.sparkSession
    store = Warehouse(spark, f"{shared_folder(spark)}/manifest/{uuid.uuid4().hex}")
    placed = store.write(ordered_leaves(leaves), "leaves")
    last = placed.agg(F.max("place")).first()[0] or 0
    blocks = store.write(paths(_block_roots(placed, levels), last >> levels, levels), "blocks")
    trees = blocks.where("place = 0").select(
        F.col("tree").alias("name"), F.col("top").alias("digest"),
        (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("place"))
    trees = store.write(trees, "trees")
    above = trees.select("name", "place").join(
        paths(trees.select(F.lit("").alias("tree"), "place", "digest"), max(trees.count() - 1, 0), levels).select(
            "place", F.col("siblings").alias("upper"), F.col("top").alias("root")), "place").drop("place")
    outer = blocks.join(above, blocks["tree"] == above["name"]).select(
        "tree", F.col("place").alias("block"), F.concat("siblings", "upper").alias("siblings"), F.col("top").alias("subroot"), "root")

    def finish(key: tuple, block: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("place"), outside.iloc[0]
        siblings, _ = subtree(block["digest"].tolist(), levels if key[1] else 0)
        proofs = [s + list(above["siblings"]) for s in siblings]
        claimed = block["presented"].fillna(block["digest"])
        return pd.DataFrame({
            "id": block["id"], "digest": block["digest"], "subroot": above["subroot"], "root": above["root"],
            "proof": [[s[1:] for s in p if s != ALONE] for p in proofs],
            "folded_root": [folded(c, p) for c, p in zip(claimed, proofs)]})

    return _in_blocks(placed, levels, F.col("id").cast("string").alias("id"), "presented").cogroup(
        outer.groupBy("tree", "block")).applyInPandas(finish, PROOFS_TYPE).withColumn("id", F.col("id").cast("long"))


def document_manifest(documents: DataFrame) -> DataFrame:
    """Proofs of all documents in a tree for each language, some of them put to the test.

    For every seventh document or so, by its id's CRC-32, a row whose n_chars
    is one too high is presented, which its proof must not bear out.
    ``verified`` tells whether it does; a null n_chars can't be changed.
    """
    digest = lambda n_chars: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = documents.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("id"),
        digest(F.col("n_chars")).alias("digest"), F.when(altered, digest(F.col("n_chars") + 1)).alias("presented"))
    return prove(leaves).select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
