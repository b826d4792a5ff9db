"""How document filters overlap, for every order in which they could run.

Whether a filter earns its place depends on what runs before it.  Instead of
running every order, each document is reduced to a mask of the filters that it
fails.  For every mask there is one big integer with a field for each step of
each order, 1 where such a document is removed.  The sum of these integers
over a part of the corpus holds all counts at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.sources.warehouse import Warehouse, shared_folder

#: Bytes of a field: a part may hold 2**63 - 1 documents before one could run into the next.
FIELD_BYTES = 8
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
AUDIT_TYPE = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)
PARTS_AT_ONCE = 100

#: White space that ends a word; other blanks belong to words.
BLANKS = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


#: When a text fails each filter: too short, repetitive, shouting, or full of symbols.
TEXT_FILTERS: dict[str, Callable[[Column], Column]] = {
    "A": lambda text: F.size(words(text)) < 200,
    "B": lambda text: 100 * F.size(F.array_distinct(words(text))) < 50 * F.size(words(text)),
    "C": lambda text: 100 * (F.length(text) - F.length(F.translate(text, CAPITALS, ""))) > 2 * F.length(text),
    "D": lambda text: text.rlike("[#$%&*|]"),
}
#: Fails when the text occurs with a smaller doc_id.
COPY_FILTER = "E"


@cache
def removals(filters: str) -> tuple[list[str], list[int]]:
    """All orders of the filters, and for each mask of failed filters the big integer of its removals."""
    orders = ["".join(p) for p in permutations(filters)]
    wide = []
    for mask in range(1 << len(filters)):
        failed = {f for i, f in enumerate(filters) if mask >> i & 1}
        wide.append(sum(1 << 8 * FIELD_BYTES * (i * len(filters) + next(k for k, f in enumerate(order) if f in failed))
                        for i, order in enumerate(orders) if failed))
    return orders, wide


def unpacked(total: int, orders: int, steps: int) -> np.ndarray:
    """The fields of a summed integer, a row for each order and a column for each step."""
    return np.frombuffer(total.to_bytes(orders * steps * FIELD_BYTES, "little"), "<i8").reshape(orders, steps)


def order_counts(filters: str, tallies: Iterable[Mapping[str, int]]) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of one part by order and step.

    ``tallies`` has for each mask the number of documents ``n`` and how many
    of them are ``good`` and ``toxic``.
    """
    tallies = list(tallies)
    orders, wide = removals(filters)
    removed, good, toxic = (unpacked(sum(t[k] * wide[t["mask"]] for t in tallies), len(orders), len(filters))
                            for k in ("n", "good", "toxic"))
    at = np.array([[filters.index(f) for f in order] for order in orders])
    every = range(len(filters))
    # A filter that runs first removes all that fail it, one that runs last only what fails nothing else.
    fails = np.array([removed[at[:, 0] == f, 0][0] for f in every])
    alone = np.array([removed[at[:, -1] == f, -1][0] for f in every])
    shares = np.array([removed[at == f].sum() for f in every])
    return dict(zip(COUNTS, (sum(t["n"] for t in tallies) - removed.cumsum(axis=1), removed, fails[at] - removed,
                             alone[at], good, toxic, shares[at])))


def audit_orders(outcomes: DataFrame, filters: str) -> DataFrame:
    """One row for each part, order of ``filters`` and step (from 1), with ``COUNTS``.

    ``outcomes`` has part, mask (bit i set: fails ``filters[i]``), good and
    toxic of every document.  kept: documents left after the step; removed:
    those it takes; redundant: those failing its filter that are gone already;
    unique_fails: those failing its filter only; good_lost and toxic_lost: the
    good and toxic ones among the removed; shapley: what its filter removes,
    summed over all orders.  No outcomes give no rows.
    """
    flag = lambda c: F.count_if(F.coalesce(F.col(c), F.lit(False)))
    tallies = outcomes.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), flag("good").alias("good"), flag("toxic").alias("toxic"))
    # At most one tally for each mask, so a part's list is short however many documents it has.
    parts = tallies.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("tallies"))
    orders = removals(filters)[0]

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PARTS_AT_ONCE):
                some = batch.slice(at, PARTS_AT_ONCE)
                counts = [order_counts(filters, t) for t in some.column("tallies").to_pylist()]
                size = len(orders) * len(filters)
                yield pa.record_batch({
                    "part": some.column("part").take(pa.array(np.repeat(np.arange(len(counts)), size))),
                    "filter_order": pa.array([o for o in orders for _ in filters] * len(counts)),
                    "step": pa.array(np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders) * len(counts))),
                    **{c: pa.array(np.concatenate([x[c].ravel() for x in counts]).astype(np.int64)) for c in COUNTS}})

    return parts.mapInArrow(audited, AUDIT_TYPE)


def filter_outcomes(documents: DataFrame, labels: DataFrame,
                    text_filters: Mapping[str, Callable[[Column], Column]] = TEXT_FILTERS) -> DataFrame:
    """(part, mask, good, toxic) of every document: its source, what it fails, and its labels.

    The last bit stands for ``COPY_FILTER``.  A null text counts as empty and
    a null source as an empty one.  Of equal texts those with the least doc_id
    pass; a document without an id passes only if no equal text has one.  Of
    several labels of a document the greatest counts.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    mask = sum((f(text).cast("int") * (1 << i) for i, f in enumerate(text_filters.values())), F.lit(0))
    known = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    # Texts are read once; from here on a document is a few bytes.
    store = Warehouse(spark, f"{shared_folder(spark)}/filters/{uuid.uuid4().hex}")
    judged = store.write(documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), mask.alias("mask"),
                                          F.unhex(F.sha2(text, 256)).alias("digest")), "judged")
    least = judged.groupBy("digest").agg(F.min("doc_id").alias("least"), F.lit(0).alias("copy"))
    # Matched by text and id together, the copies of a frequent text spread over all tasks.
    found = judged.join(least.withColumnRenamed("digest", "same"),
                        (F.col("digest") == F.col("same")) & F.col("doc_id").eqNullSafe(F.col("least")), "left")
    copy = F.coalesce("copy", F.lit(1)) * (1 << len(text_filters))
    return found.withColumn("mask", F.col("mask") + copy).join(known, "doc_id", "left").select("part", "mask", "good", "toxic")


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_orders`` of the text filters and the copy filter over ``documents``, by source."""
    return audit_orders(filter_outcomes(documents, labels), "".join(TEXT_FILTERS) + COPY_FILTER)
