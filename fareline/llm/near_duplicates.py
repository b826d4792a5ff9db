"""Documents that share most of their word n-grams.

Candidates come from a MinHash LSH forest.  Each tree orders the documents by
a sequence of minima over their word n-grams; those with a common prefix lie
together.  Matching starts from full sequences and shortens the prefix until
a pair at the similarity threshold meets in some tree with the target
probability.  Documents that meet are compared by all their minima, which
drops those that share a prefix by chance.  The others are grouped and
compared exactly, each pair once.

Documents with the same n-grams are one class and are compared as one.
"""

from __future__ import annotations

import itertools
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.blocks import block_pairs, found_links, group_by_links, with_size
from fareline.operators.components import connected_components
from fareline.sources.warehouse import Warehouse, shared_folder


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``words`` words in lower case.

    A shorter text counts as one run; a text without words has none.
    """
    found = (text or "").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hash_word, found), np.uint64, len(found))
    if len(h) < words:
        h = np.concatenate([h, np.full(words - len(h), len(h), np.uint64)])
    run = np.zeros(len(h) - words + 1, np.uint64)
    for i in range(words):
        run = (run ^ h[i:len(h) - words + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        run ^= run >> np.uint64(29)
    return np.unique(run)


class _WordHashes(dict):
    """Hashes of words, the same in every process; the first ones are remembered."""

    def __missing__(self, word: str) -> int:
        h = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        if len(self) < 5_000:
            self[word] = h
        return h


hash_word = _WordHashes().__getitem__


def signature(grams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least value of the n-grams under each of a family of 32-bit hash functions."""
    values, out = (grams >> np.uint64(32)).astype(np.uint32), np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), 2048):
        mixed = (values[None, start:start + 2048] ^ (factors[:, None] >> np.uint32(3))) * factors[:, None]
        np.minimum(out, mixed.min(axis=1), out=out)
    return out


def prefix_for_recall(similarity: float, trees: int, depth: int, recall: float) -> int:
    """The longest prefix at which a pair of the given similarity meets in some tree with probability ``recall``."""
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


def least_agreement(similarity: float, minima: int, missed: float = 1e-6) -> int:
    """How many of its minima a pair of the given similarity has in common, but for a share of ``missed`` pairs."""
    below = 0.0
    for k in range(minima + 1):
        below += math.comb(minima, k) * similarity ** k * (1 - similarity) ** (minima - k)
        if below > missed:
            return k
    return minima


def alike(minima: np.ndarray, starts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect all rows of a node with at least ``least`` equal minima.

    Rows of a node lie together, from one of ``starts`` to the next.
    """
    ends = np.append(starts[1:], len(minima))
    first = np.repeat(starts, ends - starts)
    near = (minima == minima[first]).sum(axis=1) >= least
    found = np.flatnonzero(near & (np.arange(len(minima)) != first))
    a, b = [found], [first[found]]
    for start in np.unique(first[~near]):  # some rows are unlike the first, but may be like others
        rows = np.arange(start, ends[np.searchsorted(starts, start)])
        ahead, free = rows[near[rows]][1:].tolist(), rows[~near[rows]]
        values = minima[free]
        while len(free):
            if not ahead:
                ahead, free, values = [free[0]], free[1:], values[1:]
            at = ahead.pop()
            hit = (values == minima[at]).sum(axis=1) >= least
            if hit.any():
                a.append(free[hit])
                b.append(np.full(len(a[-1]), at))
                ahead += free[hit].tolist()
                free, values = free[~hit], values[~hit]
    return np.concatenate(a), np.concatenate(b)


def forest_links(classes: DataFrame, least: int, block: int) -> DataFrame:
    """(a, b): links that connect all classes that meet in some tree and have ``least`` or more equal minima.

    ``classes`` has key, labels (its node in each tree) and minima, a byte of
    each.  Large nodes are compared by pairs of blocks of ``block`` classes.
    """
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []  # the last node may go on in the next batch
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                waiting.append(batch)
            if not waiting:
                return
            rows = pa.Table.from_batches(waiting).combine_chunks()
            places = np.stack([rows[c].to_numpy() for c in ("label", "left", "right")])
            starts = np.flatnonzero(np.append(True, (places[:, 1:] != places[:, :-1]).any(axis=0)))
            whole = len(rows) if batch is None else starts[-1]
            waiting = rows.slice(whole).to_batches()
            if whole:
                values = b"".join(rows["minima"].slice(0, whole).to_pylist())
                a, b = alike(np.frombuffer(values, np.uint8).reshape(whole, -1), starts[starts < whole], least)
                keys = rows["key"].chunk(0)
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(a)), keys.take(pa.array(b))], ["a", "b"])

    nodes = with_size(classes.select("key", F.explode("labels").alias("label")), "label", "key").where("size > 1")
    met = nodes.select("key", "label", F.ceil(F.col("size") / block).cast("int").alias("blocks"))
    places = ["label", "left", "right"]
    return block_pairs(met.join(classes.select("key", "minima"), "key")).repartition(*places).sortWithinPartitions(
        *places).select("key", "minima", *places).mapInArrow(links, "a binary, b binary").distinct()


def compare_blocks(similarity: float):
    """Compares the n-gram sets of a pair of blocks through the matrix of how many each two have in common."""
    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        copies, own = group["copies"].to_numpy(), group["block"].to_numpy()
        grams = group["grams"].chunk(0)
        sizes = np.diff(grams.offsets.to_numpy())
        rows = np.repeat(np.arange(len(sizes)), sizes)
        _, columns, seen = np.unique(grams.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = seen[columns] > 1  # an n-gram of one document alone is in no intersection
        order = np.argsort(columns[shared], kind="stable")
        rows, columns = rows[shared][order], (np.cumsum(seen > 1) - 1)[columns[shared][order]]
        common = np.zeros((len(sizes), len(sizes)), np.float32)
        for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, 2048):
            a, b = np.searchsorted(columns, [start, start + 2048])
            part = np.zeros((len(sizes), 1 + columns[b - 1] - start), np.float32)
            part[rows[a:b], columns[a:b] - start] = 1
            common += part @ part.T
        linked = np.empty(common.shape, bool)
        for i, shared in enumerate(common):
            linked[i] = shared >= similarity * (sizes[i] + sizes - shared) - 1e-3
        np.fill_diagonal(linked, False)
        if group["left"][0].as_py() != group["right"][0].as_py():
            linked &= own[:, None] != own[None, :]  # a block's own pairs are compared where it meets itself
        return found_links(group["key"].chunk(0), linked, copies, np.ones(len(sizes), bool))

    return compare


def near_duplicates(documents: DataFrame, words: int = 5, similarity: float = 0.8, recall: float = 0.9999,
                    trees: int = 20, depth: int = 5, block: int = 1000, node_block: int = 5000) -> DataFrame:
    """Every document with its group of near duplicates.

    ``documents`` has doc_id and text.  Two documents are linked when their
    sets of runs of ``words`` words have a Jaccard similarity of ``similarity``
    or more.  Returns doc_id, n_links (other documents linked directly) and
    group_id, the smallest doc_id reachable by links.  Texts without words
    link with nothing.  Rows without an id are left out; a repeated id counts
    as many documents as it has rows.
    """
    return _grouped(documents, words, similarity, recall, trees, depth, block, node_block).select(
        F.col("id").alias("doc_id"), "n_links", "group_id")


def _grouped(documents: DataFrame, words: int = 5, similarity: float = 0.8, recall: float = 0.9999,
             trees: int = 20, depth: int = 5, block: int = 1000, node_block: int = 5000) -> DataFrame:
    """(id, content, n_links, group_id, component) for every row with an id; content is a hash of its text."""
    spark = documents.sparkSession
    store = Warehouse(spark, f"{shared_folder(spark)}/near-duplicates/{uuid.uuid4().hex}")
    prefix = prefix_for_recall(similarity, trees, depth, recall)
    factors = np.random.default_rng(5).integers(1 << 31, size=trees * depth, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, labels, minima = [], [], []
            for t in batch["text"]:
                grams = shingles(t.as_py(), words)
                keys.append(fingerprint(grams) if len(grams) else None)
                least = signature(grams, factors) if len(grams) else None
                minima.append(None if least is None else least.astype(np.uint8).tobytes())
                labels.append(None if least is None else [
                    xxhash.xxh3_64_intdigest(values[:prefix].tobytes(), seed=tree) - (1 << 63)
                    for tree, values in enumerate(least.reshape(trees, depth))])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["content"], pa.array(keys, pa.binary()), pa.array(labels, pa.list_(pa.int64())),
                 pa.array(minima, pa.binary())], ["id", "content", "key", "labels", "minima"])

    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), "text")
    sketched = store.write(texts.withColumn("content", F.xxhash64("text")).mapInArrow(
        sketch, "id long, content long, key binary, labels array<long>, minima binary"), "sketched")
    classes = store.write(sketched.where("key IS NOT NULL").groupBy("key").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("labels").alias("labels"),
        F.first("minima").alias("minima")), "classes")
    groups = connected_components(forest_links(classes, least_agreement(similarity, trees * depth), node_block))
    candidates = with_size(groups.withColumnRenamed("id", "key"), "component", "key").select(
        "key", "component", F.ceil(F.col("size") / block).cast("int").alias("blocks"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [shingles(t.as_py(), words) for t in batch["text"]]
            # A repeated id may have other texts too.
            same = pa.array([fingerprint(g) == k.as_py() for g, k in zip(grams, batch["key"], strict=True)])
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["component"], batch["blocks"], batch["copies"],
                 pa.array([g.view(np.int64) for g in grams], pa.list_(pa.int64()))],
                ["key", "component", "blocks", "copies", "grams"]).filter(same)

    members = texts.join(candidates.join(classes.select("key", "id", "copies"), "key"), "id").mapInArrow(
        sets, "key binary, component binary, blocks int, copies long, grams array<long>").dropDuplicates(["key"])
    compared = store.write(
        block_pairs(members).groupBy("component", "left", "right").applyInArrow(
            compare_blocks(similarity), "key binary, other binary, links long"), "compared")
    return group_by_links(sketched.select("id", "content", "key"), compared)


def fingerprint(grams: np.ndarray) -> bytes:
    """A 128-bit digest that only equal sets of n-grams share."""
    return xxhash.xxh3_128_digest(grams.tobytes())


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, of the smallest id; columns stay as they are.

    Rows without an id or without words stay.  Where an id is repeated, each
    of its rows is judged by its own text.
    """
    spark = documents.sparkSession
    store = Warehouse(spark, f"{shared_folder(spark)}/one-of-each/{uuid.uuid4().hex}")
    linked = store.write(_grouped(documents).where("component IS NOT NULL AND n_links > 0"), "linked")
    # Texts that share the smallest id of their group: one of them is kept.
    texts = linked.where("id = group_id").groupBy("component", "id", "content").agg(F.count(F.lit(1)).alias("rows"))
    shared = texts.groupBy("component").agg(F.min("content").alias("first"), F.sum("rows").alias("n")).where("n > 1")
    shared = store.write(texts.join(shared, "component"), "shared")
    dropped = linked.where("id != group_id").select("id", "content").union(
        shared.where("content != first").select("id", "content"))
    repeated = shared.where("content = first AND rows > 1").select("id", "content")

    def among(rows: DataFrame):
        return (documents["doc_id"] == rows["id"]) & (F.xxhash64(documents["text"]) == rows["content"])

    kept = documents.join(dropped, among(dropped), "left_anti")
    if not repeated.isEmpty():
        whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")
        once = documents.join(repeated, among(repeated), "left_semi").select(
            whole, "doc_id", F.xxhash64("text").alias("content")).dropDuplicates(["doc_id", "content"]).select("document.*")
        kept = kept.join(repeated, among(repeated), "left_anti").union(once)
    return kept.select(*[f"`{c}`" for c in documents.columns])
