"""Removal of passages that occur more than once, by level-wise doubling.

A window is ``WINDOW`` consecutive words of one document.  Each word that lies in
a window whose word sequence also starts anywhere else is removed; all
occurrences go, and all are judged on the input.

Counting every window of a corpus would mean moving a hash per word.  So windows
half as long are counted first, and only where they repeat are they extended to
the full length:

1. Of the half-length windows inside each full window, the one with the smallest
   hash stands for it.  Equal windows choose alike, and neighbours mostly share
   their choice, so a tenth of the positions is enough to lose no repeat.
2. Full windows whose choice repeats are hashed.  The hashes of a batch of
   documents travel as a few sorted arrays, one per range of hash values, so a
   sequence that a third of all documents share is one number per batch.  Each
   range is compared in one task, and each batch gets back those that repeat.

Null and empty texts have no words; texts shorter than a window lose nothing.
Repeated rows are documents of their own, so they repeat each other.
"""

from __future__ import annotations

import hashlib
import itertools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflux.llm.batches import bounded, stored
from aeroflux.llm.words import PLAIN_WORDS, Words, hash_words, window_hashes

WINDOW = 35
RANGE_HASHES = 1_000_000


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def choices(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First words of all full windows and the half-length hash each chooses; then
    the places of all chosen half-length windows and their hashes."""
    half = (window + 1) // 2
    n = len(words.hashes)
    if n < window:
        return (np.empty(0, np.int64), np.empty(0, np.uint64)) * 2
    hashes, places = window_hashes(words, half)
    every = np.full(n - half + 1, np.iinfo(np.uint64).max, np.uint64)
    every[places] = hashes
    width = window - half + 1
    least = _sliding(every, width, np.minimum)
    last = np.repeat(words.bounds[1:], words.counts)[:len(least)]
    firsts = np.flatnonzero(np.arange(len(least)) + window <= last)
    inside = np.zeros(len(least) + 2 * (width - 1), np.uint64)
    inside[firsts + width - 1] = least[firsts]
    chosen = np.flatnonzero((_sliding(inside, width, np.maximum) == every) & (every < np.iinfo(np.uint64).max))
    return firsts, least[firsts], chosen, every[chosen]


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _first_level(window: int):
    """A summary row per document, and a row for each distinct hash it chooses."""

    def level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            words = hash_words(batch.column("text"), PLAIN_WORDS)
            _, _, places, hashes = choices(words, window)
            rows = words.rows()[places]
            order = np.lexsort((hashes, rows))
            rows, hashes = rows[order], hashes[order]
            starts = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])][:len(rows)])
            times = np.minimum(np.diff(np.r_[starts, len(rows)]), 2)
            n, m = batch.num_rows, len(starts)
            whole = [_digest((t or "").encode().split()) for t in batch.column("text").to_pylist()]
            at = pa.array(np.r_[np.arange(n), rows[starts]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_key").take(at), batch.column("doc_id").take(at),
                 pa.array(np.r_[np.zeros(n, np.int64), hashes[starts].view(np.int64)], mask=np.arange(n + m) < n),
                 pa.array(np.r_[np.zeros(n, np.int32), times.astype(np.int32)]),
                 pa.array(np.r_[words.counts, np.zeros(m, np.int64)]), pa.array([*whole, *[None] * m], pa.string())],
                ["doc_key", "doc_id", "half", "times", "n_words", "kept_sha256"])

    return level


def _number_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each batch, so that its documents can be found again."""
    for batch in bounded(batches, "text"):
        name = np.int64(uuid.uuid4().int >> 65)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(batch.num_rows, name)), *batch.columns],
                                         ["batch", *batch.schema.names])


def _candidates(batch: pa.RecordBatch, window: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, and hash and first word of each full window whose choice repeats."""
    words = hash_words(batch.column("text"), PLAIN_WORDS)
    firsts, least, _, _ = choices(words, window)
    found = batch.column("found")
    known = np.unique(found.flatten().to_numpy().view(np.uint64))
    if not len(known) or not len(firsts):
        return words, np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes, same = window_hashes(words, window)
    open_to = _among(least, known)
    return words, hashes[open_to], same[open_to]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of each named batch that stand together."""
    names = batch.column("batch").to_numpy()
    cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)]
    for start, end in itertools.pairwise(cuts):
        yield int(names[start]), batch.slice(start, end - start)


def _offer(window: int, ranges: int):
    """The candidates of each batch as one sorted array per range of hash values."""

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in bounded(batches, "text"):
            for name, batch in _parts(whole):
                hashes, counts = np.unique(_candidates(batch, window)[1], return_counts=True)
                bins = (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
                cuts = np.searchsorted(bins, np.arange(ranges + 1, dtype=np.uint64))
                full = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full), pa.array(np.full(len(full), name)),
                     pa.array([hashes[cuts[r]:cuts[r + 1]].tobytes() for r in full], pa.binary()),
                     pa.array([(counts[cuts[r]:cuts[r + 1]] > 1).tobytes() for r in full], pa.binary())],
                    ["range", "batch", "hashes", "twice"])

    return offer


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch of a range, its hashes that occur again in it or elsewhere."""

    def answer(rows: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
        sizes = [len(h) // 8 for _, h, _ in rows]
        hashes = np.frombuffer(b"".join(h for _, h, _ in rows), np.uint64)
        _, of, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        twice = np.frombuffer(b"".join(t for _, _, t in rows), bool)
        repeated = np.bincount(of[twice], minlength=len(counts)) + counts > 1
        ends = np.cumsum(sizes)
        back = [hashes[e - s:e][repeated[of[e - s:e]]].tobytes() for s, e in zip(sizes, ends)]
        return pa.RecordBatch.from_arrays([pa.array([b for b, _, _ in rows], pa.int64()), pa.array(back, pa.binary())],
                                          ["batch", "repeated"])

    waiting, current = [], None
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("range", "batch", "hashes", "twice"))
        for of_range, name, hashes, twice in zip(*columns):
            if waiting and of_range != current:
                yield answer(waiting)
                waiting = []
            current = of_range
            waiting.append((name, hashes, twice))
    if waiting:
        yield answer(waiting)


def _cut(window: int):
    """Rows of a batch come as its repeated hashes first, then its documents."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, repeated, known = None, [], None
        for whole in bounded(batches, "text"):
            for name, batch in _parts(whole):
                if name != current:
                    current, repeated, known = name, [], None
                answers = batch.column("repeated").drop_null()
                repeated += [np.frombuffer(r, np.uint64) for r in answers.to_pylist()]
                batch = batch.slice(len(answers))
                if not batch.num_rows:
                    continue
                if known is None:
                    known = np.sort(np.concatenate(repeated)) if repeated else np.empty(0, np.uint64)
                yield _result(batch, window, known)

    return cut


def _result(batch: pa.RecordBatch, window: int, known: np.ndarray) -> pa.RecordBatch:
    words, hashes, firsts = _candidates(batch, window)
    firsts = firsts[_among(hashes, known)]
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, firsts, 1)
    np.add.at(edges, firsts + window, -1)
    gone = np.cumsum(edges)[:-1] > 0
    digests, spans = [], []
    for i, text in enumerate(batch.column("text").to_pylist()):
        own = gone[words.bounds[i]:words.bounds[i + 1]]
        digests.append(_digest(list(itertools.compress((text or "").encode().split(), (~own).tolist()))))
        turns = np.flatnonzero(np.diff(np.r_[False, own, False].astype(np.int8))).tolist()
        spans.append([{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2])])
    removed = np.bincount(words.rows()[gone], minlength=batch.num_rows)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_key"), batch.column("doc_id"), pa.array(words.counts), pa.array(removed, pa.int64()),
         pa.array(digests), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
        ["doc_key", "doc_id", "n_words", "n_removed", "kept_sha256", "removed"])


RESULT = ("doc_key long, doc_id long, n_words long, n_removed long, kept_sha256 string, "
          "removed array<struct<start:int,end:int>>")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each document its ``n_words``, the spans of words ``removed`` and their
    number ``n_removed``, and the SHA-256 of the words kept, joined by spaces."""
    texts = docs.select(F.xxhash64("doc_id", F.col("text").cast("string")).alias("doc_key"),
                        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    first = stored(texts.mapInArrow(_first_level(window), "doc_key long, doc_id long, half long, times int, "
                                    "n_words long, kept_sha256 string"), "halves")
    halves = first.where("half is not null")
    # Stored, so that the join deals both sides anew and can split a common hash.
    repeated = stored(halves.groupBy("half").agg(F.sum("times").alias("n")).where("n > 1").select("half"), "repeated")
    found = stored(halves.select("half", "doc_key").join(repeated, "half").groupBy("doc_key").agg(
        F.collect_set("half").alias("found")), "found")
    candidates = stored(texts.join(found, "doc_key").mapInArrow(
        _number_batches, "batch long, doc_key long, doc_id long, text string, found array<long>"), "candidates")

    # About nine full windows share a choice.
    total = found.agg(F.sum(F.size("found"))).first()[0] or 0
    ranges = 1 + total * (window // 4) // RANGE_HASHES
    answers = (candidates.select("batch", "text", "found")
               .mapInArrow(_offer(window, ranges), "range long, batch long, hashes binary, twice binary")
               .repartition("range").sortWithinPartitions("range").mapInArrow(_compare, "batch long, repeated binary"))
    both = candidates.withColumn("repeated", F.lit(None).cast("binary")).unionByName(answers, allowMissingColumns=True)
    cut = (both.repartition("batch").sortWithinPartitions("batch", F.col("repeated").isNull())
           .mapInArrow(_cut(window), RESULT))
    others = first.where("half is null").join(found.select("doc_key"), "doc_key", "left_anti").select(
        "doc_key", "doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), "kept_sha256",
        F.array().cast("array<struct<start:int,end:int>>").alias("removed"))
    return others.unionByName(cut).drop("doc_key")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each of ``documents`` keeps once repeated passages are gone."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", "kept_sha256", "removed")
