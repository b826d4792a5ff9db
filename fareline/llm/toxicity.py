"""Toxicity scores from character n-grams.

A linear classifier over the presence of character n-grams, where each
feature is scaled by its naive Bayes log-count ratio: how much more often it
occurs in toxic than in other labelled texts.  Fitting sees a bounded sample
of labelled documents; scoring runs over every text in one pass.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.decontaminate import bucket, flagged, gram_hashes, letters, normalized
from fareline.llm.labelled import labelled_texts
from fareline.sources.warehouse import Warehouse, shared_folder

SIZES = (4, 5)
FLAG_BITS = 20


def gram_sets(text: str | None, flags: np.ndarray | None = None) -> np.ndarray:
    """Distinct hashes of a text's n-grams; with ``flags`` only those in flagged buckets.

    An n-gram may begin or end with the space around a word but never spans two words.
    """
    codes = letters(f" {normalized(text or '')} ")
    spaces = np.concatenate([[0], np.cumsum(codes == 32)])
    found = []
    for size in SIZES:
        h = gram_hashes(codes, size)
        wanted = spaces[size - 1:len(h) + size - 1] == spaces[1:len(h) + 1]
        found.append(h[wanted if flags is None else wanted & flagged(h, flags)])
    return np.unique(np.concatenate(found))


def flags_of(features: np.ndarray) -> np.ndarray:
    flags = np.zeros(1 << FLAG_BITS, np.uint8)
    flags[bucket(features, FLAG_BITS)] = 1
    return flags


def present(text: str | None, features: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Indexes of the (sorted) ``features`` that a text has."""
    h = gram_sets(text, flags)
    k = np.searchsorted(features, h)
    k[k == len(features)] = 0
    return k[features[k] == h] if len(features) else k[:0]


@dataclass
class ToxicityModel:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float

    def score(self, text: str | None, flags: np.ndarray) -> float:
        z = self.bias + self.weights[present(text, self.features, flags)].sum()
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def _indexes(features: np.ndarray):
    @F.arrow_udf("array<int>")
    def indexes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        flags = flags_of(features)
        for texts in batches:
            yield pa.array([present(t.as_py(), features, flags) for t in texts], pa.list_(pa.int32()))

    return indexes


def fit_logistic(rows: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 25) -> tuple[np.ndarray, float]:
    """Ridge-penalized logistic regression by Newton's method; both labels weigh the same, the bias is not penalized."""
    toxic = max(1, labels.sum())
    weigh = np.where(labels == 1, max(1, len(labels) - toxic) / toxic, 1.0)
    x = np.hstack([rows, np.ones((len(rows), 1))])
    ridge = np.append(np.full(rows.shape[1], penalty), 1e-6)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weigh * (p - labels)) + ridge * w
        curve = (x * (weigh * p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def fit_toxicity(sample: DataFrame, features: int = 2000, min_share: float = 0.005,
                 penalty: float = 1.0) -> ToxicityModel:
    """A model from a bounded ``sample`` (text, label) with labels 0 and 1.

    Candidates are the n-grams in at least ``min_share`` of the toxic texts;
    the ``features`` with the most telling log-count ratios are kept.  Without
    any toxic text every score is the share of toxic texts, near zero.
    """
    spark = sample.sparkSession
    store = Warehouse(spark, f"{shared_folder(spark)}/toxicity/{uuid.uuid4().hex}")
    texts = store.write(sample.select("text", "label").repartition(4 * spark.sparkContext.defaultParallelism), "sample")
    totals = {r["label"]: r["n"] for r in texts.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    grams = texts.where("label = 1").select(F.explode(_gram_column("text")).alias("gram"))
    often = grams.groupBy("gram").count().where(F.col("count") >= max(3, min_share * toxic))
    found = np.sort(often.select("gram").toArrow()["gram"].to_numpy().astype(np.int64).view(np.uint64))
    counts = np.zeros((2, len(found)))
    seen = texts.select("label", F.explode(_indexes(found)("text")).alias("k")).groupBy("label", "k").count()
    for r in seen.toArrow().to_pylist():
        counts[r["label"], r["k"]] = r["count"]
    ratio = np.log((counts[1] + 1) / (toxic + 2)) - np.log((counts[0] + 1) / (clean + 2))
    best = np.sort(np.argsort(-np.abs(ratio) * np.sqrt(counts[1]), kind="stable")[:features])
    found, ratio = found[best], ratio[best]
    rows = texts.select("label", _indexes(found)("text").alias("k")).toArrow()
    x = np.zeros((rows.num_rows, len(found)))
    for i, k in enumerate(rows["k"].to_pylist()):
        x[i, k] = ratio[k]
    weights, bias = fit_logistic(x, rows["label"].to_numpy(), penalty)
    return ToxicityModel(found, weights * ratio, bias)


def _gram_column(text: str) -> Column:
    @F.arrow_udf("array<long>")
    def grams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([gram_sets(t.as_py()).view(np.int64) for t in texts], pa.list_(pa.int64()))

    return grams(text)


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """Probability that a text is toxic, 0 to 1; a null text is scored as an empty one."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        flags = flags_of(model.features)
        for texts in batches:
            yield pa.array([model.score(t.as_py(), flags) for t in texts], pa.float64())

    return score(text)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: by the CRC-32 of its id's decimal text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def toxic_documents(documents: DataFrame, labels: DataFrame, max_toxic: int = 1500, max_clean: int = 4500,
                    threshold: float = 0.7) -> DataFrame:
    """Every document with its toxicity score, from a model that never saw the held-out third.

    Returns doc_id, held_out, score and predicted (1 from ``threshold`` on).
    Documents without an id are scored too, as not held out.
    """
    sample = labelled_texts(documents, labels, "toxic", {1: max_toxic, 0: max_clean}, ~held_out(3, 1))
    model = fit_toxicity(sample)
    scored = documents.select("doc_id", held_out(3, 1).alias("held_out"), toxicity_score(model).alias("score"))
    return scored.select("*", (F.col("score") >= threshold).cast("int").alias("predicted"))
