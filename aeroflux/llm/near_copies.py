"""Near-duplicate documents: tensored MinHash banding, then links on whole sets.

A document's set holds its distinct shingles of three words.  Two documents are
linked if their sets have a Jaccard similarity of at least ``SIMILARITY`` per
cent; links make components.

1. Each set gets two small collections of bands of ``ROWS`` minima.  A table key
   is a band of the first collection together with one of the second, so 2 * n
   bands of minima serve n ** 2 tables, where separate tables would need n ** 2
   times the minima.  There are as many bands as it takes for a pair at the limit
   of similarity to share no key with a chance of ``MISSED`` at most: 10 for 85 %,
   14 for 80 %.  A closer pair is missed with less.
2. Documents with equal sets are one from here on, so copies cost nothing.
   Sets that share a key are candidates.  Each batch names one set per key, so
   even a key that a third of all sets share is a few rows.
3. Inside each candidate component all pairs are checked on the whole sets, one
   set against all others at a time.  A component with too many shingles for a
   task is dealt into blocks, and each pair of blocks is a task of its own.

Null and empty texts and texts without words have an empty set and are linked
with nothing.  Rows that share a doc_id are separate documents with one id; a
null doc_id never names a component unless no other id is there.  Sets are told
apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflux.llm.batches import bounded, stored, unused
from aeroflux.llm.components import connected_components
from aeroflux.llm.words import FOLDED_WORDS, hash_words, mix, window_hashes

SHINGLE = 3
SIMILARITY = 85
MISSED = 0.00015
ROWS = 3
BLOCK_SHINGLES = 1_000_000
KEYS_AT_ONCE = 250_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts, document by document and sorted
    within each, and where each document's begin and end."""
    words = hash_words(texts, FOLDED_WORDS)
    hashes, firsts = window_hashes(words, shingle)
    rows = words.rows()[firsts]
    few = np.flatnonzero((words.counts > 0) & (words.counts < shingle))
    for count in range(1, shingle):  # the whole sequence is the one shingle
        whole = few[words.counts[few] == count]
        total = np.zeros(len(whole), np.uint64)
        for k in range(count):
            total = mix(total * _STEP + words.hashes[words.bounds[whole] + k])
        hashes, rows = np.r_[hashes, total], np.r_[rows, whole]
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])][:len(hashes)]
    return hashes[new], np.searchsorted(rows[new], np.arange(len(texts) + 1))


def minima(hashes: np.ndarray, starts: np.ndarray, count: int) -> Iterator[np.ndarray]:
    """``count`` MinHash values of each non-empty set."""
    random = np.random.default_rng(85)
    for _ in range(count):
        add, times = random.integers(1, 1 << 63, 2, dtype=np.uint64)
        yield np.minimum.reduceat((hashes ^ add) * (times | np.uint64(1)), starts)


def bands_for(similarity: int) -> int:
    """How many bands a collection needs for pairs of ``similarity`` per cent."""
    apart = max(1 - (similarity / 100) ** ROWS, 1e-9)
    return math.ceil(math.log(MISSED / 2) / math.log(apart))


def _sketches(shingle: int, n_bands: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            hashes, bounds = shingle_sets(batch.column("text"), shingle)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            names = np.zeros(batch.num_rows, np.int64)
            bands = np.zeros((batch.num_rows, 2 * n_bands), np.uint64)
            if len(full):
                starts = bounds[:-1][full]
                total = np.add.reduceat(mix(hashes), starts) * _STEP + sizes[full].astype(np.uint64)
                names[full] = mix(total).view(np.int64)
                for k, least in enumerate(minima(hashes, starts, 2 * n_bands * ROWS)):
                    bands[full, k // ROWS] = mix(bands[full, k // ROWS] * _STEP + least)
            packed = [row.tobytes() if size else None for row, size in zip(bands, sizes)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                 pa.array(names, mask=sizes == 0), pa.array(packed, pa.binary())],
                ["doc_id", "text_key", "n_shingles", "set_id", "bands"])

    return sketch


def _shared_keys(n_bands: int):
    def shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per table key of a batch with the first set that has it; each other set
        of the key gets a row that links it to that first one."""
        at_once = max(1, KEYS_AT_ONCE // n_bands ** 2)
        for batch in (b.slice(start, at_once) for b in batches for start in range(0, b.num_rows, at_once)):
            sets = batch.column("set_id").to_numpy()
            bands = np.frombuffer(b"".join(batch.column("bands").to_pylist()), np.uint64).reshape(-1, 2 * n_bands)
            left, right = bands[:, :n_bands, None] * _STEP, bands[:, None, n_bands:]
            places = np.arange(n_bands * n_bands, dtype=np.uint64).reshape(1, n_bands, n_bands)
            keys = mix(left + right + places).reshape(len(sets), -1)
            found, first, of = np.unique(keys, return_index=True, return_inverse=True)
            leaders = sets[first // (n_bands * n_bands)]
            links = np.stack([np.repeat(sets, n_bands * n_bands), leaders[of.ravel()]], 1)
            links = np.unique(links[links[:, 0] != links[:, 1]], axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.r_[found.view(np.int64), links[:, 0]]), pa.array(np.r_[leaders, links[:, 0]]),
                 pa.array(np.r_[leaders, links[:, 1]])], ["key", "a", "b"])

    return shared_keys


def _links_of_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key: the links given, and one from each set to the key's first."""
    key = leader = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, a, b = (batch.column(c).to_numpy() for c in ("key", "a", "b"))
        given = a != b
        k, s = keys[~given], a[~given]
        links = [np.stack([a[given], b[given]], 1)]
        if len(k):
            starts = np.flatnonzero(np.r_[True, k[1:] != k[:-1]])
            leaders = s[starts]
            if k[0] == key:
                leaders[0] = leader
            lead = np.repeat(leaders, np.diff(np.r_[starts, len(k)]))
            links.append(np.stack([s, lead], 1)[s != lead])
            key, leader = k[-1], leaders[-1]
        links = np.unique(np.concatenate(links), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def _rare_shingles(codes: np.ndarray, bounds: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of each set, as many as it takes for two sets that are similar
    enough to share one of them: codes and their sets, both in ascending order."""
    sizes = np.diff(bounds)
    sets = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((codes, np.bincount(codes)[codes], sets))
    needed = sizes - -(-similarity * sizes // 100) + 1
    rare = order[np.arange(len(codes)) - np.repeat(bounds[:-1], sizes) < np.repeat(needed, sizes)]
    rare = rare[np.lexsort((sets[rare], codes[rare]))]
    return codes[rare], sets[rare]


def linked(hashes: np.ndarray, bounds: np.ndarray, side: np.ndarray, similarity: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose similarity is high enough.

    Only sets that share a rare shingle are compared, once, and only while they are not
    connected through others.  If ``side`` holds both 0 and 1, only pairs across it count.
    """
    n, sizes = len(bounds) - 1, np.diff(bounds)
    _, codes = np.unique(hashes, return_inverse=True)
    marked, latest = np.zeros(codes.max() + 1, dtype=np.int64), np.zeros(n, dtype=np.int64)
    group, members, links = np.arange(n), [[i] for i in range(n)], []
    across = side.any() and not side.all()

    rare, holders = _rare_shingles(codes, bounds, similarity)
    ends = np.searchsorted(rare, rare, side="right")
    shared = np.flatnonzero(np.arange(len(rare)) + 1 < ends)  # later sets hold the shingle too
    shared = shared[np.argsort(holders[shared], kind="stable")]
    turns = np.searchsorted(holders[shared], np.arange(n + 1)).tolist()
    places, ends, connected = shared.tolist(), ends[shared].tolist(), set()
    for one in range(n):
        found = []
        for place, end in zip(places[turns[one]:turns[one + 1]], ends[turns[one]:turns[one + 1]]):
            if end not in connected:
                later = holders[place + 1:end]
                later = later[group[later] != group[one]]
                found.append(later)
                if not len(later):
                    connected.add(end)
        others = np.concatenate(found) if found else np.empty(0, np.int64)
        latest[others] = np.arange(len(others))
        others = others[latest[others] == np.arange(len(others))]  # each once
        near = 100 * np.minimum(sizes[one], sizes[others]) >= similarity * np.maximum(sizes[one], sizes[others])
        others = others[near & (side[others] != side[one])] if across else others[near]
        if not len(others):
            continue
        own = codes[bounds[one]:bounds[one + 1]]
        marked[own] = 1
        firsts = np.cumsum(sizes[others]) - sizes[others]
        at = np.arange(sizes[others].sum()) + np.repeat(bounds[others] - firsts, sizes[others])
        common = np.add.reduceat(marked[codes[at]], firsts)
        marked[own] = 0
        for other in others[100 * common >= similarity * (sizes[one] + sizes[others] - common)].tolist():
            joined, kept = sorted((int(group[one]), int(group[other])), key=lambda g: len(members[g]))
            if kept != joined:
                group[members[joined]] = kept
                members[kept] += members[joined]
                members[joined] = []
                links.append((one, other))
    return links


def _verify(shingle: int, similarity: int):
    def of_group(group: pa.Table) -> np.ndarray:
        hashes, bounds = shingle_sets(group.column("text"), shingle)
        sets = group.column("set_id").to_numpy()
        _, once = np.unique(sets, return_index=True)
        if len(once) < len(sets):
            return of_group(group.take(pa.array(np.sort(once))))
        links = np.array(linked(hashes, bounds, group.column("side").to_numpy(), similarity), int).reshape(-1, 2)
        return sets[links]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        current = None
        for batch in bounded(batches, "text"):
            tasks = batch.column("task").to_numpy()
            cuts = [0, *(np.flatnonzero(tasks[1:] != tasks[:-1]) + 1).tolist(), len(tasks)]
            for start, end in zip(cuts, cuts[1:]):
                if waiting and tasks[start] != current:
                    yield _edges(of_group(pa.Table.from_batches(waiting)))
                    waiting = []
                current = tasks[start]
                waiting.append(batch.slice(start, end - start))
        if waiting:
            yield _edges(of_group(pa.Table.from_batches(waiting)))

    return verify


def _edges(links: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def near_copies(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """For each document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id it is connected with), ``kept`` (is that its own) and ``text_key``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.xxhash64(F.col("text").cast("string")).alias("text_key"))
    n_bands = bands_for(similarity)
    sketches = stored(texts.mapInArrow(
        _sketches(shingle, n_bands), "doc_id long, text_key long, n_shingles long, set_id long, bands binary"),
        "sketches")
    sets = stored(sketches.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_key", "n_shingles", "bands")).alias("one")),
        "sets")
    keys = sets.select("set_id", "one.bands").mapInArrow(_shared_keys(n_bands), "key long, a long, b long")
    candidates = connected_components(
        keys.repartition("key").sortWithinPartitions("key").mapInArrow(_links_of_keys, "a long, b long"))

    members = stored(sets.join(candidates.withColumnRenamed("node", "set_id"), "set_id").select(
        "set_id", "root", F.col("one.doc_id").alias("_id"), F.col("one.text_key").alias("_key"),
        F.col("one.n_shingles").alias("n")), "members")
    blocks = stored(members.groupBy("root").agg(
        F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("long").alias("blocks")), "blocks")
    dealt = members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks")).select(
        "set_id", "root", "_id", "_key", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        .alias("other")).select(
        "set_id", "_id", "_key", F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other"))
        .alias("task"), (F.col("block") > F.col("other")).cast("long").alias("side"))
    chosen = texts.join(dealt, texts.doc_id.eqNullSafe(dealt._id) & (texts.text_key == dealt._key))
    links = (chosen.select("task", "side", "set_id", "text").repartition("task").sortWithinPartitions("task")
             .mapInArrow(_verify(shingle, similarity), "a long, b long"))
    components = connected_components(links).withColumnRenamed("node", "set_id")

    rooted = sets.select("set_id", "first_id").join(components, "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(rooted.join(smallest, "root").select("set_id", "component_id"), "components")
    return sketches.drop("bands").join(named, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.col("text_key")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        "doc_id", "n_shingles", "component_id", "kept", "text_key")


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest doc_id."""
    id_, key, gone_key = (unused(docs, c) for c in ("_id", "_key", "_gone"))
    gone = near_copies(docs, shingle, similarity).where("not kept").select(
        F.col("doc_id").alias(id_), F.col("text_key").alias(gone_key)).distinct()
    keyed = docs.withColumn(key, F.xxhash64(F.col("text").cast("string")))
    kept = keyed.join(gone, keyed.doc_id.cast("long").eqNullSafe(gone[id_]) & (keyed[key] == gone[gone_key]),
                      "left_anti")
    return kept.dropDuplicates(["doc_id", key]).drop(key)


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of each of ``documents``."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet")).drop("text_key")
