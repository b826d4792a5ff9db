"""Finding benchmark items inside documents, with a few edits allowed.

If an item of m characters occurs in a text with at most e edits, then at
least m + 1 - q - q * e of its character q-grams occur there unchanged, all
close to one diagonal of the item-by-text matrix.  Shared q-grams are counted
in overlapping diagonal bands; only a band that reaches this count is aligned.

Items and their q-grams are tables.  While the q-grams are few enough, by a
limit, every task counts with a copy of them.  Those of a larger benchmark are
joined with the texts' own, of which a bitmap of a fixed size leaves only what
items may have and what lies close together.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators.joins import fits_broadcast
from fareline.sources.warehouse import Warehouse, shared_folder

MATCHES_TYPE = "array<struct<item_id:long,start:int,end:int,edits:int>>"
#: Most q-grams of a benchmark, of 28 bytes each, that every task gets a copy of; more are joined by a shuffle.
BROADCAST_GRAMS = 1_000_000
BAND_TYPE = "array<struct<item:long,band:long>>"
BASE = 0x9E3779B97F4A7C15
FLAG_BITS = 24
WORD = re.compile(r"\w+|[^\w\s]")


def normalized(text: str) -> str:
    """Lower case, with each run of white space as one space."""
    return " ".join(text.lower().split())


def letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def gram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of each run of ``q`` letters, by doubling the run length."""
    if len(codes) < q:
        return np.empty(0, np.uint64)
    runs, size, done, out = codes.astype(np.uint64) + np.uint64(1), 1, 0, None
    n = len(codes) - q + 1
    while size <= q:
        if q & size:  # the runs of this size that make up q, from the left
            part = runs[done:done + n]
            out = part.copy() if out is None else out * np.uint64(pow(BASE, size, 1 << 64)) + part
            done += size
        if 2 * size <= q:
            runs = runs[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + runs[size:]
        size *= 2
    return out


def bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The leading ``bits`` of each hash."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def flagged(hashes: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """The flag of each hash's bucket; ``flags`` has one byte for each of a power of two buckets."""
    return flags.take(bucket(hashes, len(flags).bit_length() - 1), mode="wrap").view(np.bool_)


def crowded(at: np.ndarray, k: np.ndarray, least: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """The hits among ``at`` (ascending) that lie with ``least`` hits or more inside some ``span``."""
    if len(at) < least:
        return at[:0], k[:0]
    starts = np.flatnonzero(at[least - 1:] - at[:len(at) - least + 1] <= span)
    change = np.zeros(len(at) + 1, np.int64)
    change[starts] += 1
    change[starts + least] -= 1
    kept = np.cumsum(change[:-1]) > 0
    return at[kept], k[kept]


def align(item: np.ndarray, text: np.ndarray, low: int, high: int, budget: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the best occurrence of ``item`` between two diagonals, if within budget.

    Row i of the band holds the cost of aligning the first i letters of the
    item so that they end at text position i + diagonal.  The start is packed
    below the cost, so that it is carried along.
    """
    diagonals = np.arange(low, high + 1)
    far, shift = np.int64(1) << 60, 32
    steps = np.arange(len(diagonals), dtype=np.int64) << shift
    ends = diagonals
    cost = np.where((ends >= 0) & (ends <= len(text)), ends.astype(np.int64), far)
    padded = np.concatenate([text, [0]])
    for i, letter in enumerate(item):
        inside = (ends >= 0) & (ends < len(text))
        differs = (padded[np.where(inside, ends, len(text))] != letter) | ~inside
        across = np.where(inside, cost + (differs.astype(np.int64) << shift), far)
        dropped = np.append(cost[1:], far) + (1 << shift)
        cost = np.minimum(across, dropped)
        cost = np.minimum.accumulate(cost - steps) + steps
        ends = diagonals + i + 1
        cost[(ends < 0) | (ends > len(text))] = far
        if cost.min() >> shift > budget:
            return None
    k = int(np.argmin(cost))
    return int(cost[k] >> shift), int(cost[k] & ((1 << shift) - 1)), int(ends[k])


@F.arrow_udf(T.StringType())
def _normalized(texts: pa.Array) -> pa.Array:
    return pa.array([t if t is None else normalized(t) for t in texts.to_pylist()], pa.string())


def _bitmap(values: DataFrame) -> np.ndarray:
    """Flags for a column of hashes, ``hash``: each sets two of 2**``FLAG_BITS``, by its first and its next bits."""
    places = F.array(*[F.shiftrightunsigned("hash", 64 - n * FLAG_BITS).bitwiseAND((1 << FLAG_BITS) - 1).cast("int") for n in (1, 2)])
    found = values.select(F.explode(places).alias("place")).distinct().toArrow()
    flags = np.zeros(1 << FLAG_BITS, np.bool_)
    flags[found["place"].to_numpy()] = True
    return flags


def _may_be_known(hashes: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Whether both flags of a hash are set, which is so for few unknown ones."""
    first, second = (hashes >> np.uint64(64 - n * FLAG_BITS) & np.uint64((1 << FLAG_BITS) - 1) for n in (1, 2))
    return flags[first.view(np.int64)] & flags[second.view(np.int64)]


def item_grams(items: DataFrame, q: int) -> DataFrame:
    """(item, hash, offset) of every q-gram of the items (item, words)."""
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, words in zip(batch["item"].to_pylist(), batch["words"].to_pylist()):
                h = gram_hashes(letters(words), q)
                yield pa.record_batch({"item": pa.array(np.full(len(h), item)), "hash": pa.array(h.view(np.int64)),
                                       "offset": pa.array(np.arange(len(h), dtype=np.int32))})

    return items.select("item", "words").mapInArrow(grams, "item long, hash long, offset int")


def crowded_grams(text: Column, flags: np.ndarray, q: int, least: int, span: int) -> Column:
    """The q-grams of a text that are flagged and have ``least`` such within ``span`` characters, with their places."""
    @F.arrow_udf("array<struct<hash:long,at:int>>")
    def spots(texts: pa.Array) -> pa.Array:
        hashes, places, ends = [], [], [0]
        for t in texts:
            h = gram_hashes(letters(normalized(t.as_py() or "")), q)
            at = np.flatnonzero(_may_be_known(h, flags))
            at, h = crowded(at, h[at], least, span)
            hashes.append(h)
            places.append(at)
            ends.append(ends[-1] + len(at))
        spot = pa.StructArray.from_arrays([pa.array(np.concatenate(hashes).view(np.int64) if hashes else [], pa.int64()),
                                           pa.array(np.concatenate(places) if places else [], pa.int32())], ["hash", "at"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spot)

    return spots(text)


@F.arrow_udf(T.StructType([T.StructField(c, T.IntegerType()) for c in ("start", "end", "edits")]))
def _aligned(texts: pa.Array, items: pa.Array, budgets: pa.Array, bands: pa.Array) -> pa.Array:
    """The best occurrence of an item in the given diagonal bands of a text, or null."""
    out = []
    for text, words, budget, lows in zip(texts, items.to_pylist(), budgets.to_pylist(), bands.to_pylist()):
        text, best = normalized(text.as_py()), None
        codes, item = letters(text), letters(words)
        for low in sorted(band * (budget + 1) - budget for band in lows):
            high = low + 4 * budget + 2
            if (at := text.find(words, max(0, low), max(0, high) + len(item))) >= 0:
                best = (0, at, at + len(item))
                break
            if found := align(item, codes, low, high, budget):
                best = min(found, best or found)
        out.append(best and {"edits": best[0], "start": best[1], "end": best[2]})
    return pa.array(out, pa.struct([("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())]))


@dataclass
class GramIndex:
    """The q-grams of a small benchmark by hash: ``hashes`` in order, and from ``first`` on the places of each.

    A place is an item, by its position in ``ids``, and an offset in it.
    """

    hashes: np.ndarray
    first: np.ndarray
    ids: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    budgets: np.ndarray
    needed: np.ndarray
    flags: np.ndarray

    @classmethod
    def of(cls, grams: pa.Table) -> GramIndex:
        """From rows of hash, item, offset, budget and needed."""
        h = grams["hash"].to_numpy().view(np.uint64)
        order = np.argsort(h, kind="stable")
        unique, first = np.unique(h[order], return_index=True)
        flags = np.zeros(1 << 20, np.uint8)
        flags[bucket(unique, 20)] = 1
        ids, one, items = np.unique(grams["item"].to_numpy(), return_index=True, return_inverse=True)
        return cls(unique, np.append(first, len(h)), ids, items[order], grams["offset"].to_numpy()[order].astype(np.int64),
                   *[grams[c].to_numpy()[one].astype(np.int64) for c in ("budget", "needed")], flags)

    def bands(self, codes: np.ndarray, q: int, least: int, span: int) -> tuple[np.ndarray, np.ndarray]:
        """Items and their diagonal bands that share enough q-grams with a text."""
        h = gram_hashes(codes, q)
        at = np.flatnonzero(flagged(h, self.flags)) if len(h) else np.empty(0, np.int64)
        k = np.minimum(np.searchsorted(self.hashes, h[at]), len(self.hashes) - 1)
        same = self.hashes[k] == h[at]
        at, k = crowded(at[same], k[same], least, span)
        many = self.first[k + 1] - self.first[k]
        posting = np.repeat(self.first[k] - np.cumsum(many) + many, many) + np.arange(many.sum())
        item = self.items[posting]
        band = (np.repeat(at, many) - self.offsets[posting]) // (self.budgets[item] + 1) + (1 << 32)
        keys, n = np.unique(np.concatenate([item << 34 | band, item << 34 | (band - 1)]), return_counts=True)
        item = keys >> 34
        enough = n >= self.needed[item]
        return self.ids[item[enough]], (keys[enough] & ((1 << 34) - 1)) - (1 << 32)


def counted_bands(text: Column, index: GramIndex, q: int, least: int, span: int) -> Column:
    """The bands of items that share enough q-grams with a text."""
    @F.arrow_udf(BAND_TYPE)
    def count(texts: pa.Array) -> pa.Array:
        found = [index.bands(letters(normalized(t.as_py() or "")), q, least, span) for t in texts]
        ends = np.cumsum([0, *[len(items) for items, _ in found]])
        column = lambda i: pa.array(np.concatenate([f[i] for f in found]) if found else [], pa.int64())
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([column(0), column(1)], ["item", "band"]))

    return count(text)


def _long_matches(texts: DataFrame, items: DataFrame, store: Warehouse, q: int, broadcast_grams: int) -> DataFrame:
    """(key, item_id, start, end, edits) of items with q-grams enough to be counted."""
    size, budget = F.col("size"), F.col("budget")
    items = items.withColumn("needed", size + 1 - q - q * budget)
    least, span = items.agg(F.min("needed"), F.max(size + 2 * budget)).first()
    if least is None:
        return texts.select("key", *[F.lit(0).alias(c) for c in ("item_id", "start", "end", "edits")]).limit(0)
    grams = store.write(item_grams(items, q), "grams").join(items.select("item", "budget", "needed"), "item")
    # Bands are two steps wide and begin at every step, so drifting by the budget stays within one.
    if fits_broadcast(grams, broadcast_grams):
        found = counted_bands(F.col("text"), GramIndex.of(grams.toArrow()), q, least, span)
        suspects = store.write(texts.withColumn("bands", found).where(F.size("bands") > 0).dropDuplicates(["key"]), "suspects")
        bands = suspects.select("key", F.inline("bands"))
    else:
        found = crowded_grams(F.col("text"), _bitmap(grams), q, least, span)
        suspects = store.write(texts.withColumn("spots", found).where(F.size("spots") > 0).dropDuplicates(["key"]), "suspects")
        band = F.floor((F.col("at") - F.col("offset")) / (budget + 1))
        bands = suspects.select("key", F.inline("spots")).join(grams, "hash").select(
            "key", "item", "needed", F.explode(F.array(band, band - 1)).alias("band")).groupBy("key", "item", "band").agg(
            F.count(F.lit(1)).alias("n"), F.max("needed").alias("needed")).where("n >= needed")
    pairs = bands.groupBy("key", "item").agg(F.collect_list("band").alias("bands")).join(
        suspects.select("key", "text"), "key").join(items, "item")
    return pairs.select("key", "item_id", _aligned("text", "words", "budget", "bands").alias("m")).where(
        "m IS NOT NULL").select("key", "item_id", "m.start", "m.end", "m.edits")


def _short_matches(texts: DataFrame, items: DataFrame) -> DataFrame:
    """The same for items too short for that, where they occur unchanged as whole words."""
    count = F.arrow_udf(lambda words: pa.array([len(WORD.findall(w)) for w in words.to_pylist()], pa.int32()), "int")
    lengths = [r[0] for r in items.select(count("words")).distinct().collect()]  # less than 2 * q of them
    if not lengths:
        return texts.select("key", *[F.lit(0).alias(c) for c in ("item_id", "start", "end", "edits")]).limit(0)
    hashed = F.arrow_udf(lambda words: pa.array([text_hash(w) for w in words.to_pylist()], pa.int64()), "long")
    flags = _bitmap(items.select(hashed("words").alias("hash")))

    @F.arrow_udf("array<struct<words:string,start:int>>")
    def runs(texts: pa.Array) -> pa.Array:
        out = []
        for text in (normalized(t.as_py() or "") for t in texts):
            spans, first = [m.span() for m in WORD.finditer(text)], {}
            for length in lengths:
                for (start, _), (_, end) in zip(spans, spans[length - 1:]):
                    first.setdefault(text[start:end], start)
            known = _may_be_known(np.array([text_hash(w) for w in first], np.int64).view(np.uint64), flags)
            out.append([{"words": w, "start": s} for (w, s), k in zip(first.items(), known) if k])
        return pa.array(out, pa.list_(pa.struct([("words", pa.string()), ("start", pa.int32())])))

    return texts.select("key", F.inline(runs("text"))).join(items, "words").select(
        "key", "item_id", "start", (F.col("start") + F.col("size")).alias("end"), F.lit(0).alias("edits")).distinct()


def text_hash(text: str) -> int:
    """A 64-bit hash of a short text, the same in every process."""
    codes = letters(text)
    return int(gram_hashes(codes, len(codes)).view(np.int64)[0]) if len(codes) else 0


def content_key(text: Column) -> Column:
    return F.sha2(text, 256)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, text: str = "text", q: int = 10, edit_rate: float = 0.08,
                      broadcast_grams: int = BROADCAST_GRAMS) -> DataFrame:
    """(key, item_id, start, end, edits) of the benchmark items that texts hold; ``key`` is the text's ``content_key``.

    An item (item_id, text) is found where it occurs whole with edits of at
    most ``edit_rate`` of its length; upper and lower case and the amount of
    white space don't count.  Of several occurrences the best is given, with
    positions in the text so normalized.  Items of fewer than ``2 * q``
    characters are found only without edits and as whole words, so a common
    word as an item is found in every text that has it.  Null and empty texts
    hold nothing, and items without an id or a text don't count.
    """
    spark = documents.sparkSession
    store = Warehouse(spark, f"{shared_folder(spark)}/benchmark/{uuid.uuid4().hex}")
    size = F.char_length("words")
    known = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("long").alias("item_id"), _normalized("text").alias("words")).where("words != ''").distinct()
    items = store.write(known.select(
        F.xxhash64("item_id", "words").alias("item"), "item_id", "words", size.alias("size"),
        # Within this budget at least one q-gram always stays whole.
        F.least(F.floor(size * edit_rate), F.floor((size - q) / q)).cast("int").alias("budget")), "items")
    texts = documents.select(content_key(F.col(text)).alias("key"), F.col(text).alias("text")).where("text != ''")
    found = _long_matches(texts, items.where(F.col("size") >= 2 * q), store, q, broadcast_grams).union(
        _short_matches(texts, items.where(F.col("size") < 2 * q)))
    # A repeated item id may stand for several texts: its best match counts.
    best = F.min(F.struct("edits", "start", "end")).alias("m")
    return store.write(found.groupBy("key", "item_id").agg(best).select("key", "item_id", "m.start", "m.end", "m.edits"), "matches")


def with_benchmark_matches(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                           into: str = "benchmark_matches", **options) -> DataFrame:
    """``documents`` with an array of the benchmark items that each text holds, as ``benchmark_matches`` finds them.

    A column already named ``into`` is replaced; all others and all rows stay.
    """
    found = benchmark_matches(documents, benchmark, text, **options).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("item_id", "start", "end", "edits"))).alias("found"))
    whole = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"),
                             content_key(F.col(text)).alias("key"))
    return whole.join(found, "key", "left").select(
        *[F.col(f"document.`{c}`") for c in documents.columns if c != into],
        F.coalesce("found", F.array().cast(MATCHES_TYPE)).cast(MATCHES_TYPE).alias(into))


def contaminated_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each benchmark item found in a document: doc_id, item_id, start, end, edits."""
    return documents.select("doc_id", content_key(F.col("text")).alias("key")).join(
        benchmark_matches(documents, benchmark), "key").select("doc_id", "item_id", "start", "end", "edits")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item; columns and other rows stay."""
    held = benchmark_matches(documents, benchmark).select("key").distinct()
    return documents.join(held, content_key(documents["text"]) == held["key"], "left_anti")
