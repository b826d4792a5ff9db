"""Fingerprints of texts that can be matched by position.

A fingerprint lists the anchors of a text in their order.  An anchor is a run
of ``RUN`` characters whose least inner run of ``INNER`` characters, by hash,
stands at one of its edges (a closed syncmer).  Whether a run is an anchor
depends on nothing around it, so a passage brings the same anchors into every
text that holds it, and an edit changes only those it touches.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.ordering import counted_before, cut, key_range

RUN, INNER = 32, 8
#: Ids of neighbouring documents that are brought together.
NEIGHBOURS = 64
#: Odd constants that spread character codes over 64 bits.
SPREAD, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * MIX
    hashes ^= hashes >> np.uint64(32)
    return hashes * MIX


def _run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` values (a power of two), each step doubling the runs."""
    hashes, size, factor = codes, 1, SPREAD
    while size < length:
        hashes = hashes[:-size] * factor + hashes[size:]
        size, factor = 2 * size, factor * factor
    return _mixed(hashes)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    size, ends = 1, len(values) - width + 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:ends], values[width - size:width - size + ends])


def anchors(text: str) -> np.ndarray:
    """32-bit hashes of a text's anchors in order; a shorter text than ``RUN`` is one anchor itself."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(codes):
        return np.zeros(0, np.uint32)
    if len(codes) < RUN:
        codes = np.concatenate([codes, np.zeros(RUN - len(codes), np.uint64)])
    with np.errstate(over="ignore"):
        inner = _run_hashes(codes, INNER)
        width = RUN - INNER + 1
        least, count = _least(inner, width), len(codes) - RUN + 1
        at = np.flatnonzero((least == inner[:count]) | (least == inner[width - 1:]))
        if not len(at):  # short texts may have no such run: take the one whose inner run is least
            at = least.argmin(keepdims=True)
        return (_run_hashes(codes, RUN)[at] >> np.uint64(32)).astype(np.uint32)


def _alike(a: bytes, b: bytes) -> float:
    if a == b:
        return 1.0
    first, second = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    # What both begin and end with is matched at once, the rest by the longest sequence common to both.
    short = min(len(first), len(second))
    differ = np.flatnonzero(first[:short] != second[:short])
    head = int(differ[0]) if len(differ) else short
    differ = np.flatnonzero(first[len(first) - short + head:][::-1] != second[len(second) - short + head:][::-1])
    tail = int(differ[0]) if len(differ) else short - head
    shared = head + tail + _common(first[head:len(first) - tail], second[head:len(second) - tail])
    return 2 * shared / (len(first) + len(second))


def _common(first: np.ndarray, second: np.ndarray) -> int:
    """Length of the longest run of anchors that occur in both, in the same order.

    The n-th occurrence of an anchor is matched with the n-th in the other, so
    a text of many repeats stays as cheap as any other.
    """
    both = np.isin(second, first)
    if not both.any():
        return 0
    places = defaultdict(list)
    for i in np.flatnonzero(both)[::-1].tolist():
        places[int(second[i])].append(i)
    ends: list[int] = []  # the least place at which a sequence of each length can end
    for anchor in first[np.isin(first, second)].tolist():
        if places[anchor]:
            at = places[anchor].pop()
            k = bisect_left(ends, at)
            ends[k:k + 1] = [at]
    return len(ends)


def fingerprints(*texts: Column) -> Column:
    """The fingerprints of some texts of a row, as an array of strings.

    Each has the anchors of a text in order, as base64 of little-endian 32-bit
    numbers, and is empty for a null or empty text.  Texts that the row before
    had too are not read again.
    """
    width = len(texts)

    @F.arrow_udf("array<string>")
    def written(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        known: dict[str, str] = {}
        for batch in batches:
            rows = []
            for row in zip(*batch):
                before, known = known, {}
                for text in (x.as_py() or "" for x in row):
                    if text not in known:
                        known[text] = before.get(text) or base64.b64encode(anchors(text).astype("<u4").tobytes()).decode()
                    rows.append(known[text])
            yield pa.ListArray.from_arrays(pa.array(range(0, len(rows) + 1, width), pa.int32()), pa.array(rows, pa.string()))

    return written(*texts)


def likeness(one: Column, *others: Column) -> Column:
    """For each other fingerprint the share of anchors that it has in common with ``one``, in the same order.

    An array of numbers from 0 to 1.  Equal texts give 1, also empty ones; a
    null counts as empty.
    """
    @F.arrow_udf("array<double>")
    def compared(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = ([base64.b64decode(x.as_py() or "") for x in row] for row in zip(*batch))
            yield pa.array([[_alike(first, x) for x in rest] for first, *rest in rows], pa.list_(pa.float64()))

    return compared(one, *others)


def with_next_text(documents: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): each text and that of the next greater doc_id; the first follows the last.

    Null texts count as empty.  Documents meet in ranges of ids, so each text
    is shuffled once, and only the first of every range is also sent to the
    range before.  Repeated ids are put in the order of their texts, and rows
    without an id come first.
    """
    low, high = key_range(documents, "doc_id")
    # Never null, so that no filter is put before the shuffle, which then serves both uses below.
    near = F.coalesce(F.expr(f"coalesce(doc_id, {low}L) div {NEIGHBOURS}"), F.lit(0))
    ranged = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), near.alias("key")).repartition("key")
    order = Window.partitionBy("key").orderBy("doc_id", "text")
    numbers = counted_before(
        documents.select(near.alias("key")).distinct().withColumn("n", F.lit(1)),
        cut(low, NEIGHBOURS), cut(high, NEIGHBOURS)).select("key", "before")
    ranges = numbers.count()
    firsts = ranged.withColumn("nth", F.row_number().over(order)).where("nth = 1")
    follow = firsts.join(numbers, "key").select(
        F.pmod(F.col("before") - 1, F.lit(max(ranges, 1))).alias("number"), F.col("text").alias("ahead"))
    follow = follow.join(numbers.select(F.col("before").alias("number"), F.col("key").alias("range")), "number")
    linked = ranged.withColumn("following", F.lead("text").over(order))
    return linked.join(follow, (F.col("key") == F.col("range")) & F.col("following").isNull(), "left").select(
        "doc_id", "text", F.coalesce("following", "ahead").alias("next_text"))


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """How well fingerprints recognize a text whose second half was replaced, and the document after it.

    Per document: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.  The edited text keeps all
    but the last half of a text's characters (rounded down) and goes on with
    as many from the start of the next document, or all that it has.
    """
    half = F.expr("char_length(text) div 2")
    edited = F.concat(F.expr("left(text, char_length(text) - char_length(text) div 2)"), F.left("next_text", half))
    changed = with_next_text(documents).select("doc_id", "text", "next_text", edited.alias("edited"))
    found = changed.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints(F.col("text"), F.col("edited"), F.col("next_text")).alias("f"))
    own, edited, following = (F.col("f")[i] for i in range(3))
    return found.select(
        "doc_id", "n_chars", "edited_sha256", own.alias("fingerprint"), edited.alias("edited_fingerprint"),
        likeness(own, edited, following).alias("near")).select(
        "*", F.col("near")[0].alias("near_edited"), F.col("near")[1].alias("near_next")).drop("near")
