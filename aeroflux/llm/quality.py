"""Quality classifier: an SVM on n-gram indicators scaled by Naive Bayes ratios.

A text is described by which n-grams it holds, not how often: runs of three
bytes, and runs of eight words written as which of them repeat the word before.
Each indicator is
scaled by the log ratio of its smoothed shares in the good and in the bad
training texts, and each text to length one.  A linear hinge-loss model is
then fitted to these vectors by dual coordinate descent.

The model is fitted on at most ``FIT_ROWS`` labelled documents, the ones whose
ids hash lowest, so the model and what reaches the driver are bounded.  Scoring
reads every whole text once and moves none.

Labels that are null, or that contradict each other for one doc_id, are not
learned from.  Without labels of both classes every score is 0.5.  Null and
empty texts have no indicators; they get the score of the model's constant.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflux.llm.batches import bounded
from aeroflux.llm.words import PLAIN_WORDS, hash_words, text_bytes

FIT_ROWS = 8_000
BITS = 18
REPEATS = 8
SIZE = (1 << BITS) + (1 << REPEATS)
PASSES = 12
COST = 1.0
STEEPNESS = 4.0
ACCEPTED = 0.3
FOLDS = 5


def indicators(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted numbers of the n-grams it holds."""
    data, offsets = text_bytes(texts)
    codes = data[:-2].astype(np.uint32)
    codes |= data[1:-1].astype(np.uint32) << np.uint32(8)
    codes |= data[2:].astype(np.uint32) << np.uint32(16)
    codes *= np.uint32(0x9E3779B1)
    codes >>= np.uint32(32 - BITS)
    words = hash_words(texts, PLAIN_WORDS)
    repeats = np.zeros(len(words.hashes) + REPEATS, dtype=np.int64)
    repeats[1:len(words.hashes)] = words.hashes[1:] == words.hashes[:-1]
    patterns = sum(repeats[k:k + len(words.hashes)] << k for k in range(REPEATS)) + (1 << BITS)
    present = np.zeros(SIZE, dtype=bool)
    for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        own = codes[start:max(start, end - 2)]
        present[own] = True
        present[patterns[words.bounds[i] + 1:max(words.bounds[i] + 1, words.bounds[i + 1] - REPEATS + 1)]] = True
        found = np.flatnonzero(present)
        present[found] = False
        yield found


@dataclass
class QualityModel:
    """Ratio and weight of each indicator, and the constant."""

    ratios: np.ndarray
    weights: np.ndarray
    constant: float

    def score(self, found: np.ndarray) -> float:
        """0 to 1; higher means that a good text is likelier."""
        r = self.ratios[found]
        margin = self.constant + float(self.weights[found] @ r) / max(float(np.sqrt(r @ r)), 1e-9)
        return float(1 / (1 + np.exp(-STEEPNESS * margin)))


def fit(texts: list[np.ndarray], good: np.ndarray, passes: int = PASSES, cost: float = COST) -> QualityModel:
    """Fit on the indicators of labelled texts."""
    if good.all() or not good.any():
        return QualityModel(np.zeros(SIZE), np.zeros(SIZE), 0.0)
    counts = np.ones((2, SIZE))
    for found, label in zip(texts, good):
        counts[int(label), found] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    vectors = []
    for found in texts:
        r = ratios[found]
        vectors.append(r / max(np.sqrt(r @ r), 1e-9))
    weights, constant, duals = np.zeros(SIZE), 0.0, np.zeros(len(texts))
    signs = np.where(good, 1.0, -1.0)
    random = np.random.default_rng(8)
    for _ in range(passes):
        for i in random.permutation(len(texts)):
            found, x, y = texts[i], vectors[i], signs[i]
            slope = y * (weights[found] @ x + constant) - 1
            new = min(max(duals[i] - slope / (x @ x + 1), 0.0), cost)
            if new != duals[i]:
                step = (new - duals[i]) * y
                weights[found] += step * x
                constant += step
                duals[i] = new
    return QualityModel(ratios, weights, float(constant))


def held_out(doc_id) -> F.Column:
    """Is this document kept from training?  One in ``FOLDS`` is, and those without id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> QualityModel:
    """Fit a model on at most ``rows`` documents that are labelled and not held out."""
    chosen = (labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
              .groupBy(F.col("doc_id").cast("long").alias("_id"))
              .agg(F.min("quality").alias("good"), F.max("quality").alias("_most")).where("good = _most")
              .orderBy(F.xxhash64("_id"), "_id").limit(rows).select("_id", "good"))
    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), F.col("text").cast("string").alias("text")).join(
        F.broadcast(chosen), "_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            found = [f.astype(np.int32).tobytes() for f in indicators(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("good"), pa.array(found)],
                                             ["_id", "good", "found"])

    # Rows that repeat one doc_id would lift the bound; one of them is enough.
    learned = (texts.dropDuplicates(["_id"]).select("_id", F.col("good").cast("int"), "text")
               .mapInArrow(describe, "_id long, good int, found binary").toArrow().sort_by("_id"))
    return fit([np.frombuffer(f, np.int32) for f in learned["found"].to_pylist()],
               learned["good"].to_numpy() == 1)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            scores = [shared.value.score(found) for found in indicators(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(score, "doc_id long, score double")


def drop_low_quality(docs: DataFrame, labels: DataFrame, accepted: float = ACCEPTED) -> DataFrame:
    """The rows of ``docs`` whose score is at least ``accepted``."""
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            yield batch.filter(pa.array([shared.value.score(found) >= accepted
                                         for found in indicators(batch.column("text"))], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of each of ``documents``, learned from ``labels``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scored = score_documents(docs, train(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
