"""Packing tokenized documents into sequences of a fixed capacity.

Best-fit packing needs only how many pieces there are of each length, a
table with at most one row per length.  The plan is made over these counts;
each piece then takes the planned slot with its rank among the pieces of its
length.  Texts and token ids never pass through the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.bpe import ByteLevelBpe
from fareline.sources.warehouse import Warehouse, shared_folder

PIECES_TYPE = "array<struct<start:long,length:int,ids:binary>>"


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                 text: str = "text") -> DataFrame:
    """The documents cut into pieces of at most ``capacity`` tokens.

    Adds piece (from 0), start (tokens of its document before it), length and
    ids (little-endian unsigned 32-bit), in place of columns of these names,
    and drops ``text``; all other columns stay.  A document's ids are those of its text and then ``end_id``, so an
    empty or null text gives one piece of one token.  Of a document that is
    cut, only the first piece is shorter than ``capacity``.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = f.read()

    @F.arrow_udf(PIECES_TYPE)
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteLevelBpe(tokenizer)  # goes with the task, as workers live on
        end = np.array([end_id], "<u4").tobytes()
        kind = pa.struct([("start", pa.int64()), ("length", pa.int32()), ("ids", pa.binary())])
        for texts in batches:
            offsets, starts, lengths, ids = [0], [], [], []
            for t in (x.as_py() for x in texts):
                whole = bpe.encode(t or "") + end
                n, at = len(whole) // 4, 0
                while at < n:
                    size = (n - at) % capacity or capacity
                    starts.append(at)
                    lengths.append(size)
                    ids.append(whole[4 * at:4 * (at + size)])
                    at += size
                offsets.append(len(ids))
            values = pa.StructArray.from_arrays(
                [pa.array(starts, pa.int64()), pa.array(lengths, pa.int32()), pa.array(ids, pa.binary())],
                fields=list(kind))
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    kept = [c for c in documents.columns if c not in (text, "piece", "start", "length", "ids")]
    return documents.select(*kept, F.posexplode(pieces(text)).alias("piece", "p")).select(
        *kept, "piece", "p.start", "p.length", "p.ids")


def best_fit_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit-decreasing over counts of lengths, as runs of slots.

    A run (length, first, last, sequence, each, offset) seats the pieces of
    that length with ranks first to last - 1: ``each`` of them side by side
    from ``offset`` in every sequence from ``sequence`` on.  Sequences with
    equal contents are handled as one, so the work depends on the number of
    lengths and not on the number of pieces.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # room left -> runs (first sequence, how many)
    slots, sequences = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            room = next((r for r in range(length, capacity + 1) if free.get(r)), None)
            if room is None:
                room, new = capacity, -(-left // (capacity // length))
                free.setdefault(room, []).append((sequences, new))
                sequences += new
            first, many = free[room].pop()
            fit = room // length
            full = min(many, left // fit)
            part = left - full * fit if full < many else 0
            for start, n, each in ((first, full, fit), (first + full, int(part > 0), part)):
                if n:
                    slots.append((length, rank, rank + n * each, start, each, capacity - room))
                    free.setdefault(room - each * length, []).append((start, n))
                    rank += n * each
                    left -= n * each
            if (rest := many - full - (part > 0)) > 0:
                free[room].append((first + many - rest, rest))
    return slots


def pack(pieces: DataFrame, capacity: int = 1024, lane_rows: int = 10_000) -> DataFrame:
    """``pieces`` with the sequence_id and offset at which each is placed.

    Needs a ``length`` column of 1 to ``capacity``; all columns are kept, so
    leave out wide ones that are not wanted.  Every sequence is filled without
    gaps from offset 0.  Ranks within a length are counted in lanes of about
    ``lane_rows`` rows, so a length that most pieces share is spread out.
    """
    spark = pieces.sparkSession
    table = Warehouse(spark, f"{shared_folder(spark)}/packing/{uuid.uuid4().hex}").write(pieces, "pieces")
    counts = {r["length"]: r["n"] for r in table.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots = spark.createDataFrame(
        best_fit_slots(counts, capacity),
        "length int, first long, last long, sequence long, each int, slot_offset int")
    lanes = 1 + max(counts.values(), default=0) // lane_rows
    columns = [F.col(f"p.`{c}`") for c in table.columns]
    placed = table.select(F.struct(*table.columns).alias("p"), F.col("length").alias("size"))
    placed = placed.withColumn("lane", F.pmod(F.xxhash64("p"), F.lit(lanes)))
    ahead = placed.groupBy("size", "lane").agg(F.count(F.lit(1)).alias("n")).select(
        "size", "lane",
        (F.sum("n").over(Window.partitionBy("size").orderBy("lane")) - F.col("n")).alias("ahead"))
    ranked = placed.select(
        "*", F.row_number().over(Window.partitionBy("size", "lane").orderBy("p")).alias("nth"))
    ranked = ranked.join(ahead, ["size", "lane"]).withColumn("rank", F.col("ahead") + F.col("nth") - 1)
    # One row for each run of slots: bounded by the number of lengths, whatever the number of pieces.
    seated = ranked.join(F.broadcast(slots), (F.col("size") == slots["length"])
                         & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
    at = F.col("rank") - F.col("first")
    return seated.select(
        *columns,
        (F.col("sequence") + F.floor(at / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("slot_offset") + at % F.col("each") * F.col("size")).cast("long").alias("offset"),
    )


def packed_documents(spark: SparkSession, documents: DataFrame, tokenizer_path: str, capacity: int = 1024,
                     with_ids: bool = False) -> DataFrame:
    """Place of every piece of ``documents`` (doc_id, text), with a CRC-32 of its ids.

    ``with_ids`` adds the ids themselves.  Those of a sequence's pieces in the
    order of their offsets, one behind the other, are what a model trains on.
    """
    ids = ["ids"] if with_ids else []
    pieces = token_pieces(documents.select("doc_id", "text"), tokenizer_path, capacity).select(
        "doc_id", "piece", "start", F.col("length").cast("int"), F.crc32("ids").alias("ids_crc32"), *ids)
    return pack(pieces, capacity).select(
        "doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", "sequence_id", "offset", *ids)
