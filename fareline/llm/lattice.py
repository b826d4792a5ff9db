"""Language-model scores of texts: marginal likelihood over subword lattices.

A word can be cut into pieces of an existing vocabulary in many ways.  Its
probability sums over all of them, by a forward recursion in log space, with
the whole word as one more way if training text has it.  White space always
separates words, so a document's log probability is the sum over its words
and its end.  Words and pieces have weights of their own in each language of
the corpus; the language of a text is not taken as known but summed over too.

Each distinct word is scored once, in a table of the corpus's words.  Words
above a share of all tokens, which only a bounded number of words can have,
are broadcast to the texts; a document's other words meet the table in a join.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.decontaminate import BASE
from fareline.llm.toxicity import held_out
from fareline.sources.warehouse import Warehouse, shared_folder

END = b""  # the end of a text, counted as a word; no real word is empty
WORD_START = "▁"


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, and the end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


@dataclass
class Pieces:
    """A vocabulary's pieces as hashes of their bytes, with a row of natural log weights for each language."""

    hashes: np.ndarray
    weights: np.ndarray
    longest: int
    byte_weight: float

    @classmethod
    def of(cls, pieces: list[bytes], weights: np.ndarray, longest: int, byte_weight: float) -> Pieces:
        h = np.array([_hash(p) for p in pieces], np.uint64)
        order = np.argsort(h)
        return cls(h[order], np.atleast_2d(weights)[:, order], longest, byte_weight)

    @classmethod
    def load(cls, model_path: str) -> Pieces:
        """The pieces of a SentencePiece file.

        Unigram files hold log probabilities.  BPE files hold minus the rank
        instead, which is turned into the probability Zipf's law gives a rank.
        """
        with open(model_path, "rb") as f:
            model = sentencepiece.SentencePieceProcessor(model_proto=f.read())
        normal = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        names = [model.id_to_piece(i).replace(WORD_START, " ").encode() for i in normal]
        scores = np.array([model.get_score(i) for i in normal])
        if scores.min() < -1000:
            scores = -np.log(2.7 - scores)
        scores = scores - np.log(np.exp(scores).sum()) + np.log(0.999)
        return cls.of(names, scores, max(map(len, names)), float(np.log(0.001 / 256)))


def _hash(piece: bytes) -> int:
    h = 0
    for b in piece:
        h = (h * BASE + b + 1) & ((1 << 64) - 1)
    return h


def forward(words: list[bytes], pieces: Pieces, expected: np.ndarray | None = None,
            members: np.ndarray | None = None, stretch: int = 500) -> np.ndarray:
    """Log probability of each word in each language (rows), summed over every way to cut it into pieces.

    Words are handled together by length.  Any single byte can stand alone at
    the vocabulary's byte weight, so every word has a probability.
    With ``expected``, adds to it how often the words of each language use each
    piece; ``members`` tells which words those are.  Only for these counts,
    words of more than ``stretch`` bytes are cut after each ``stretch`` bytes.
    """
    cut = None
    if expected is None and any(len(w) >= stretch for w in words):
        long = np.array([len(w) >= stretch for w in words])
        out = np.empty((len(pieces.weights), len(words)))
        out[:, ~long] = forward([w for w in words if len(w) < stretch], pieces)
        out[:, long] = np.transpose([_forward_long(w, pieces) for w in words if len(w) >= stretch])
        return out
    if any(len(w) >= stretch for w in words):
        cut = [[(b" " + w)[i:i + stretch] for i in range(0, len(w) + 1, stretch)] for w in words]
    rows = [b" " + w for w in words] if cut is None else [c for parts in cut for c in parts]
    if cut is not None and members is not None:
        members = np.repeat(members, [len(parts) for parts in cut], axis=1)
    out = np.zeros((len(pieces.weights), len(rows)))
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    order = np.argsort(sizes, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1) if len(rows) else ():
        size = int(sizes[same[0]])
        for part in np.array_split(same, 1 + len(same) * size // 500_000):
            text = np.frombuffer(b"".join(rows[i] for i in part), np.uint8).reshape(len(part), size)
            text = np.ascontiguousarray(text.T).astype(np.uint64) + np.uint64(1)
            out[:, part] = _forward_rows(text, pieces, expected, None if members is None else members[:, part])
    if cut is None:
        return out
    many = np.array([len(parts) for parts in cut])
    return np.add.reduceat(out, np.cumsum(many) - many, axis=1)


def _forward_long(word: bytes, pieces: Pieces) -> np.ndarray:
    """The same for a single long word: where pieces occur in it is found first, for all places at once."""
    text = np.frombuffer(b" " + word, np.uint8).astype(np.uint64) + np.uint64(1)
    run, starts, ends, which = text, [], [], []
    for length in range(1, pieces.longest + 1):
        if length > 1:
            run = run[:-1] * np.uint64(BASE) + text[length - 1:]
        k = np.minimum(np.searchsorted(pieces.hashes, run), len(pieces.hashes) - 1)
        hit = np.flatnonzero(pieces.hashes[k] == run)
        starts.append(hit)
        ends.append(hit + length)
        which.append(k[hit])
    end = np.concatenate(ends)
    order = np.argsort(end, kind="stable")
    start, weights = np.concatenate(starts)[order], pieces.weights[:, np.concatenate(which)[order]].T
    first = np.searchsorted(end[order], np.arange(len(text) + 2))
    total = np.zeros((len(text) + 1, len(pieces.weights)))
    for at in range(1, len(total)):
        ways = slice(first[at], first[at + 1])
        total[at] = np.logaddexp.reduce(
            np.concatenate([total[at - 1:at] + pieces.byte_weight, total[start[ways]] + weights[ways]]))
    return total[-1]


def _forward_rows(text: np.ndarray, pieces: Pieces, expected: np.ndarray | None,
                  members: np.ndarray | None) -> np.ndarray:
    """``text`` has a row for each position and a column for each word."""
    size, n = text.shape
    total = np.full((size + 1, len(pieces.weights), n), -np.inf)
    total[0] = 0
    arcs: list[list[tuple[int, np.ndarray, np.ndarray]]] = [[] for _ in range(size)]  # by start
    runs: list[np.ndarray] = []  # hashes of the bytes from each recent start up to here, the earliest first
    for end in range(1, size + 1):
        runs = [r * np.uint64(BASE) + text[end - 1] for r in runs[-(pieces.longest - 1):]] + [text[end - 1]]
        total[end] = total[end - 1] + pieces.byte_weight
        for start, run in enumerate(runs, end - len(runs)):
            k = np.searchsorted(pieces.hashes, run)
            k[k == len(pieces.hashes)] = 0
            hit = np.flatnonzero(pieces.hashes[k] == run)
            if len(hit):
                k = k[hit]
                total[end][:, hit] = np.logaddexp(total[end][:, hit], total[start][:, hit] + pieces.weights[:, k])
                if expected is not None:
                    arcs[start].append((end, hit, k))
    if expected is not None:
        rest = np.full(total.shape, -np.inf)
        rest[size] = 0
        for start in range(size - 1, -1, -1):
            rest[start] = rest[start + 1] + pieces.byte_weight
            for end, hit, k in arcs[start]:
                onward = rest[end][:, hit] + pieces.weights[:, k]
                rest[start][:, hit] = np.logaddexp(rest[start][:, hit], onward)
                used = np.exp(total[start][:, hit] + onward - total[size][:, hit]) * members[:, hit]
                for language, own in enumerate(used):
                    np.add.at(expected[language], k, own)
    return total[size]


def word_counts(texts: DataFrame, languages: int) -> DataFrame:
    """(word, trained): every distinct word of ``texts`` with its counts by language, where not ``held_out``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained: dict[int, Counter[bytes]] = defaultdict(Counter)

        def tables() -> Iterator[pa.RecordBatch]:
            for language, counts in trained.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(counts), pa.binary()), pa.array([max(0, language)] * len(counts), pa.int32()),
                     pa.array(counts.values() if language >= 0 else [0] * len(counts), pa.int64())],
                    ["word", "language", "n"])
            trained.clear()

        for batch in batches:
            for text, language, out in zip(batch["text"], batch["language"], batch["held_out"], strict=True):
                trained[-1 if out.as_py() else language.as_py()].update(words_of(text.as_py()))
                if sum(map(len, trained.values())) > 500_000:
                    yield from tables()
        yield from tables()

    rows = texts.select("text", "language", "held_out").mapInArrow(count, "word binary, language int, n long")
    return rows.groupBy("word").agg(F.array(*[
        F.sum(F.when(F.col("language") == k, F.col("n")).otherwise(0)) for k in range(languages)]).alias("trained"))


def by_language(trained: pa.Array, languages: int) -> np.ndarray:
    """Counts as a row for each language and a column for each word."""
    return trained.flatten().to_numpy().reshape(-1, languages).T


def refit(words: DataFrame, pieces: Pieces, languages: int) -> Pieces:
    """Piece weights by expected use in the distinct words of each language: one round of expectation maximization."""
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros((languages, len(pieces.hashes)))
        for batch in batches:
            forward(batch["word"].to_pylist(), pieces, used, by_language(batch["trained"], languages) > 0)
        language, k = np.nonzero(used)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language, pa.int64()), pa.array(k, pa.int64()), pa.array(used[language, k])],
            ["language", "piece", "used"])

    # At most one row for each language and piece of the vocabulary.
    rows = words.where("word != X''").select("word", "trained").mapInArrow(
        expect, "language long, piece long, used double").groupBy("language", "piece").agg(
        F.sum("used").alias("used")).toArrow()
    used = np.full((languages, len(pieces.hashes)), 1e-3)
    used[rows["language"].to_numpy(), rows["piece"].to_numpy()] += rows["used"].to_numpy()
    return Pieces(pieces.hashes, np.log(0.999 * used / used.sum(axis=1)[:, None]), pieces.longest, pieces.byte_weight)


def language_model_scores(documents: DataFrame, pieces_path: str, rounds: int = 2,
                          common_share: float = 1e-6, max_languages: int = 6) -> DataFrame:
    """Log probability (base 10) of every text under the lattice model and under plain word counts.

    Learns from documents that are not held out: CRC-32 of the id modulo 7 is
    not 2.  Returns doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score (add-one word counts) and score.  A null text counts as empty;
    repeated ids are scored row by row.  Words with a share of the tokens above
    ``common_share`` are broadcast: at most one over that share of them exist.
    The ``max_languages`` most frequent values of lang among the documents
    learned from have weights of their own, and all others share one set; lang
    is not used when a text is scored.
    """
    spark = documents.sparkSession
    store = Warehouse(spark, f"{shared_folder(spark)}/lattice/{uuid.uuid4().hex}")
    texts = documents.select("doc_id", "text", "lang", held_out(7, 2).alias("held_out"))
    learned = {r["lang"]: r["count"] for r in texts.where("NOT held_out").groupBy("lang").count().orderBy(
        F.desc("count"), "lang").limit(max_languages).collect()}
    number = F.lit(len(learned))
    for k, lang in enumerate(learned):
        number = F.when(F.col("lang").eqNullSafe(F.lit(lang)), k).otherwise(number)
    texts = texts.select("doc_id", "text", "held_out", number.cast("int").alias("language"))
    languages = max(1, len(learned) + (len(learned) == max_languages))  # the last is for all others, if there may be any
    words = store.write(word_counts(texts, languages), "words")
    every = F.aggregate("trained", F.lit(0).cast("long"), lambda a, b: a + b)
    sums = words.agg(F.sum(every), F.count_if(every > 0), *[
        f(k) for k in range(languages)
        for f in (lambda k: F.sum(F.col("trained")[k]), lambda k: F.count_if(F.col("trained")[k] > 0))]).first()
    total, kinds = sums[0] or 0, sums[1]
    sizes, own_kinds = (np.array([x or 0 for x in sums[a::2]], float) for a in (2, 3))
    ends = words.where("word = X''").select("trained").first()
    shares = np.array(ends[0] if ends and total else np.ones(languages), float)  # each text has one end
    shares /= shares.sum()
    pieces = Pieces.load(pieces_path)
    pieces.weights = np.repeat(pieces.weights, languages, axis=0)
    for _ in range(rounds):
        pieces = refit(words, pieces, languages)
    taken = 0.75  # of each trained word's count, left to words cut into pieces
    spread = np.log(np.where(sizes > 0, taken * own_kinds / np.maximum(sizes, 1), 1.0))[:, None]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = by_language(batch["trained"], languages)
            lattice = forward(batch["word"].to_pylist(), pieces) + spread
            whole = np.log(np.maximum(counts - taken, 1e-300) / np.maximum(sizes, 1)[:, None])
            score = np.where(counts > 0, np.logaddexp(lattice, whole), lattice) / np.log(10)
            base = np.log10((counts.sum(axis=0) + 1) / (total + kinds + 1))
            yield pa.RecordBatch.from_arrays(
                [batch["word"], pa.array(counts.sum(axis=0) > 0), pa.array(base),
                 pa.array(list(score.T), pa.list_(pa.float64()))],
                ["word", "known", "base", "score"])

    weighed = store.write(
        words.mapInArrow(weigh, "word binary, known boolean, base double, score array<double>"), "weights")
    common = words.where(every > common_share * total).select("word").join(weighed, "word").toArrow()
    shared = spark.sparkContext.broadcast((
        {w: k for k, w in enumerate(common["word"].to_pylist())},
        np.column_stack([common["base"].to_numpy(), np.array(common["score"].to_pylist()).reshape(-1, languages)])))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text a row with the sums over its common words, and one for each other word.

        The first has a key that no word has, as words never hold a space.
        """
        table, weights = shared.value
        for batch in batches:
            text_of, words, n, known, base, score = [], [], [], [], [], []
            for i, (text, row) in enumerate(zip(batch["text"], batch["row"], strict=True)):
                counts = Counter(words_of(text.as_py()))
                rare, at, many = [], [], []
                for w, c in counts.items():
                    if (k := table.get(w)) is None:
                        rare.append(w)
                    else:
                        at.append(k)
                        many.append(c)
                sums = np.array(many, float) @ weights[np.array(at, int)]
                text_of += [i] * (1 + len(rare))
                words += [b" %d" % row.as_py(), *rare]
                n += [counts.total(), *[counts[w] for w in rare]]
                known += [sum(many), *[None] * len(rare)]
                base += [sums[0], *[None] * len(rare)]
                score += [sums[1:], *[None] * len(rare)]
                if len(words) > 200_000 or i == batch.num_rows - 1:
                    k = pa.array(text_of)
                    yield pa.RecordBatch.from_arrays(
                        [*(batch[c].take(k) for c in ("doc_id", "held_out", "row")), pa.array(words, pa.binary()),
                         pa.array(n, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()),
                         pa.array(score, pa.list_(pa.float64()))],
                        ["doc_id", "held_out", "row", "word", "n", "n_known", "sum_base", "sum_score"])
                    text_of, words, n, known, base, score = [], [], [], [], [], []

    # Rows with equal id and text share a key; their sums are divided by how many they are.
    rows = texts.select("doc_id", "text", "held_out", F.xxhash64("doc_id", "text").alias("row")).mapInArrow(
        split, "doc_id long, held_out boolean, row long, word binary, n long, n_known long, sum_base double, "
               "sum_score array<double>")
    whole = F.col("n_known").isNotNull()
    sums = rows.join(weighed, "word", "left").groupBy("doc_id", "row").agg(
        F.first("held_out").alias("held_out"), F.count_if(whole).alias("copies"),
        F.sum(F.when(whole, F.col("n"))).alias("n_tokens"),
        F.sum(F.when(whole, F.col("n_known")).when(F.col("known"), F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.when(whole, F.col("sum_base")).otherwise(F.col("n") * F.col("base"))).alias("base_score"),
        F.array(*[F.sum(F.when(whole, F.col("sum_score")[k]).otherwise(F.col("n") * F.col("score")[k]))
                  for k in range(languages)]).alias("scores"))
    # The sum over languages, in logarithms: each language's share of the texts times the text's probability in it.
    joint = F.array(*[F.col("scores")[k] / F.col("copies") + math.log10(p) for k, p in enumerate(shares) if p])
    most = F.array_max("joint")
    sums = sums.withColumn("joint", joint).withColumn("score", most + F.log10(F.aggregate(
        F.transform("joint", lambda x: F.pow(F.lit(10.0), x - most)), F.lit(0.0), lambda a, b: a + b)))
    return sums.select("*", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select(
        "doc_id", "held_out", *[F.expr(f"{c} div copies").alias(c) for c in ("n_tokens", "n_known")],
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base_score") / F.col("copies")).alias("base_score"), "score")
