"""Near-duplicate vectors by cosine, found exactly.

Spherical k-means deals the vectors to cells, and large cells are split into
blocks.  Cosines are computed for pairs of blocks.  A vector takes part in a
pair with another cell only if it could have a partner there: a partner lies
beyond the plane between the two cells, so a vector farther from that plane
than a link reaches has none.  No link is lost at the borders of cells.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from fareline.llm.blocks import found_links, group_by_links
from fareline.sources.warehouse import Warehouse, shared_folder


def nearest_cell(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate([
        (vectors[at:at + 2000] @ centroids.T).argmax(axis=1) for at in range(0, len(vectors), 2000)])


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 10, seed: int = 5) -> np.ndarray:
    """Unit centroids of unit vectors; cells that run empty are dropped."""
    centroids = vectors[np.random.default_rng(seed).choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest_cell(vectors, centroids), vectors)
        size = np.linalg.norm(sums, axis=1)
        centroids = sums[size > 1e-9] / size[size > 1e-9, None]
    return centroids


def scaled_by_length(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, vectors) for each vector length, the largest component of a vector scaled to 1.

    In double precision, so vectors of equal direction in single precision
    mostly get equal values.  Vectors without a direction are left out.
    """
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        at = np.flatnonzero(sizes == size)
        flat = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)  # a null component becomes NaN
        v = flat.reshape(-1, size).astype(np.float64)
        top = np.abs(v).max(axis=1)
        usable = np.isfinite(top) & (top > 0)
        if usable.any():
            yield at[usable], v[usable] / top[usable, None] + 0.0  # no negative zeros


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


@dataclass
class Blocks:
    """The blocks of all vectors of one length, numbered from ``start``; ``parts`` says how many each cell has."""

    centroids: np.ndarray
    parts: np.ndarray
    start: int

    def pairs(self, vectors: np.ndarray, keys: list[bytes], cosine: float) -> Iterator[tuple[np.ndarray, ...]]:
        """(row, own block, other block) for each block that could hold a partner of a vector, its own among them."""
        first, cell_of = np.cumsum(self.parts) - self.parts, np.repeat(np.arange(len(self.parts)), self.parts)
        digests = np.frombuffer(b"".join(keys), np.uint64)[::2]
        apart = np.sqrt(np.maximum(2 - 2 * (self.centroids @ self.centroids.T), 1e-12))
        reach = np.sqrt(1 - np.clip(cosine, 0, 1) ** 2) + 1e-6  # the sine of the widest angle of a link
        step = 1 + 50_000 // len(cell_of)
        for at in range(0, len(vectors), step):
            near = vectors[at:at + step] @ self.centroids.T
            home = near.argmax(axis=1)
            beyond = near[np.arange(len(near)), home][:, None] - near
            own = first[home] + (digests[at:at + step] % self.parts[home].astype(np.uint64)).astype(np.int64)
            row, other = np.nonzero((beyond <= reach * apart[home] + 1e-9)[:, cell_of])
            yield at + row, self.start + own[row], self.start + other


def compare_blocks(cosine: float):
    """Links between the vectors of two blocks, or within one."""
    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        (_, vectors), = scaled_by_length(group["vector"].chunk(0))
        vectors, own = unit(vectors), group["own"].to_numpy()
        left, right = (np.flatnonzero(own == group[side][0].as_py()) for side in ("left", "right"))
        close = np.empty((len(left), len(right)), bool)
        others = vectors[right].T
        for at in range(0, len(left), 500):
            close[at:at + 500] = vectors[left[at:at + 500]] @ others >= cosine
        a, b = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
        some = np.union1d(left[a], right[b])
        linked = np.zeros((len(some), len(some)), bool)
        linked[np.ix_(np.searchsorted(some, left[a]), np.searchsorted(some, right[b]))] = close[np.ix_(a, b)]
        linked |= linked.T
        np.fill_diagonal(linked, False)
        return found_links(group["key"].chunk(0).take(pa.array(some)), linked, group["copies"].to_numpy()[some],
                           np.ones(len(some), bool))

    return compare


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, cell_size: int = 5000, max_cells: int = 4096,
                           block: int = 6000) -> DataFrame:
    """Every vector with its group of near duplicates.

    ``vectors`` has vec_id and embedding.  Returns vec_id, n_links (other
    vectors at a cosine of ``cosine`` or more, in double precision),
    component_id (the least vec_id that links lead to) and kept, true for one
    vector of each component.  Every link is found.  Where vectors point
    anywhere, few pairs of cells can be ruled out, and work grows with the
    square of their number; where they lie in clusters, it grows more slowly.

    A vector that is null, zero or has a null or non-finite component links
    with nothing, and vectors of different length never link.  Rows without an
    id are left out; a repeated id counts as many vectors as it has rows.
    Centroids are fitted on about 32 vectors for each cell.
    """
    spark = vectors.sparkSession
    store = Warehouse(spark, f"{shared_folder(spark)}/vectors/{uuid.uuid4().hex}")
    kind = "array<float>" if vectors.schema["embedding"].dataType == ArrayType(FloatType()) else "array<double>"
    rows = vectors.where("vec_id IS NOT NULL").select(
        F.col("vec_id").alias("id"), F.col("embedding").cast(kind).alias("vector"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [None] * batch.num_rows
            for at, found in scaled_by_length(batch["vector"]):
                for i, v in zip(at, found, strict=True):
                    keys[i] = xxhash.xxh3_128_digest(v.tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], ["id", "vector", "key"])

    keyed = rows.mapInArrow(digest, f"id long, vector {kind}, key binary")
    centroids = {}
    counts = rows.where("vector IS NOT NULL").groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    for r in counts.collect():  # one row for each vector length
        cells = min(max_cells, 1 + r["n"] // cell_size)
        share = min(1.0, 32 * cells / r["n"])
        sample = rows.where((F.size("vector") == r["size"]) & (
            F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) <= int(share * 1_000_000))).groupBy("vector").count()
        for _, found in scaled_by_length(sample.select("vector").toArrow()["vector"].combine_chunks()):
            centroids[r["size"]] = spherical_kmeans(unit(found), cells)
    classes = store.write(keyed.where("key IS NOT NULL").groupBy("key").agg(
        F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")), "classes")

    def cells_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found in scaled_by_length(batch["vector"]):
                size = found.shape[1]
                cell, n = np.unique(nearest_cell(unit(found), centroids.get(size, np.eye(1, size))), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(cell), size, np.int32)), pa.array(cell.astype(np.int32)), pa.array(n)],
                    ["size", "cell", "n"])

    blocks, start = {}, 0
    filled = classes.select("vector").mapInArrow(cells_of, "size int, cell int, n long").groupBy("size", "cell").agg(
        F.sum("n").alias("n")).collect()  # one row for each cell: at most max_cells for each vector length
    for size in sorted({r["size"] for r in filled}):
        middle = centroids.get(size, np.eye(1, size))
        parts = np.zeros(len(middle), np.int64)
        for r in filled:
            if r["size"] == size:
                parts[r["cell"]] = -(-r["n"] // block)
        blocks[size] = Blocks(middle[parts > 0], parts[parts > 0], start)
        start += int(parts.sum())
    shared = spark.sparkContext.broadcast(blocks)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, found in scaled_by_length(batch["vector"]):
                keys = batch["key"].take(pa.array(at)).to_pylist()
                for row, own, other in shared.value[found.shape[1]].pairs(unit(found), keys, cosine):
                    yield pa.RecordBatch.from_arrays(
                        [*batch.take(pa.array(at[row])).columns, pa.array(own.astype(np.int32)),
                         pa.array(np.minimum(own, other).astype(np.int32)),
                         pa.array(np.maximum(own, other).astype(np.int32))],
                        ["key", "copies", "vector", "own", "left", "right"])

    dealt = classes.mapInArrow(deal, f"key binary, copies long, vector {kind}, own int, left int, right int")
    compared = store.write(dealt.groupBy("left", "right").applyInArrow(
        compare_blocks(cosine), "key binary, other binary, links long"), "compared")
    return group_by_links(store.write(keyed.select("id", "key"), "keys"), compared).select(
        F.col("id").alias("vec_id"), "n_links", F.col("group_id").alias("component_id"),
        (F.col("id") == F.col("group_id")).alias("kept"))
