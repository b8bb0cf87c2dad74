"""Benchmark decontamination with a generalised suffix automaton.

The words of all test items go into one suffix automaton.  Every training text
is streamed through it word by word: the automaton gives the longest run of
words ending here that also occurs in some item.  Where that run reaches the
window length, the words of the window are contaminated.  Items shorter than a
window count where they occur whole.

Items are dealt into automata of at most ``AUTOMATON_WORDS`` words (or one item),
which tasks build and store.  The texts pass through one automaton at a time, so
neither the driver nor a task ever holds more than one, however many items there
are.  All passes but the last store only what they hit, and the last one joins it;
with a single automaton the texts do not move at all.

Null and empty texts have no words and no hits.  Items without words match
nothing.  Repeated items each count under their own id; a null item id marks
words as hit but is not listed.  Repeated documents are judged one by one.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflux.llm.batches import bounded, stored, unused
from aeroflux.llm.words import LETTERS_AND_DIGITS, hash_words
from aeroflux.session import work_folder

WINDOW = 10
AUTOMATON_WORDS = 200_000
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
FILTER_BITS = 20
WORD_BYTES = 6
FOUND = "array<struct<first:int,end:int,items:array<string>>>"


@dataclass
class ItemAutomaton:
    """All runs of words of a set of items, each state with its longest length,
    its suffix link, and the items that hold its runs."""

    window: int
    lengths: list[int] = field(default_factory=lambda: [0])
    links: list[int] = field(default_factory=lambda: [-1])
    steps: list[dict[int, int]] = field(default_factory=lambda: [{}])
    holders: dict[int, set] = field(default_factory=dict)
    short: dict[int, list] = field(default_factory=dict)
    vocabulary: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    shortest: int = 0

    @classmethod
    def build(cls, items: list[tuple[int | None, np.ndarray]], window: int = WINDOW) -> ItemAutomaton:
        """``items``: ids with the hashes of their words."""
        made = cls(window)
        items = [(i, h) for i, h in items if len(h)]
        if not items:
            return made
        made.vocabulary = np.unique(np.concatenate([h for _, h in items]))
        made.shortest = min(window, *(len(h) for _, h in items))
        coded = [(i, np.searchsorted(made.vocabulary, h).tolist()) for i, h in items]
        for _, words in coded:
            last = 0
            for word in words:
                last = made._extend(last, word)
        for item, words in coded:
            made._label(item, words)
        return made

    def _extend(self, last: int, word: int) -> int:
        known = self.steps[last].get(word)
        if known is not None:
            return known if self.lengths[known] == self.lengths[last] + 1 else self._split(last, word, known)
        new = self._state(self.lengths[last] + 1, 0, {})
        at = last
        while at >= 0 and word not in self.steps[at]:
            self.steps[at][word] = new
            at = self.links[at]
        if at >= 0:
            known = self.steps[at][word]
            self.links[new] = known if self.lengths[known] == self.lengths[at] + 1 else self._split(at, word, known)
        return new

    def _state(self, length: int, link: int, steps: dict[int, int]) -> int:
        self.lengths.append(length)
        self.links.append(link)
        self.steps.append(steps)
        return len(self.lengths) - 1

    def _split(self, at: int, word: int, known: int) -> int:
        """Give the shorter runs of state ``known`` a state of their own."""
        part = self._state(self.lengths[at] + 1, self.links[known], dict(self.steps[known]))
        self.links[known] = part
        while at >= 0 and self.steps[at].get(word) == known:
            self.steps[at][word] = part
            at = self.links[at]
        return part

    def _label(self, item: int | None, words: list[int]) -> None:
        state = 0
        if len(words) < self.window:
            for word in words:
                state = self.steps[state][word]
            while self.lengths[self.links[state]] >= len(words):
                state = self.links[state]
            self.short.setdefault(state, []).append((len(words), item))
            return
        for place, (_, state, length) in enumerate(self.follow(words)):
            if place + 1 >= self.window:
                self.holders.setdefault(self._window_state(state), set()).add(item)

    def _window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a longer run."""
        while self.lengths[self.links[state]] >= self.window:
            state = self.links[state]
        return state

    def follow(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """For each word: its place, and the state and length of the longest run
        ending there that some item holds."""
        state, length = 0, 0
        lengths, links, steps = self.lengths, self.links, self.steps
        for place, word in enumerate(words):
            while state and word not in steps[state]:
                state = links[state]
                length = lengths[state]
            following = steps[state].get(word)
            if following is None:
                length = 0
            else:
                state, length = following, length + 1
            yield place, state, length

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set]]:
        """Windows that occur in ``words``: first and one past last place, items."""
        for place, state, length in self.follow(words):
            if length >= self.window:
                yield place + 1 - self.window, place + 1, self.holders[self._window_state(state)]
            while self.short and state > 0:
                for size, item in self.short.get(state, ()):
                    if size <= length:
                        yield place + 1 - size, place + 1, {item}
                state = self.links[state]

    def scan(self, hashes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, set]]:
        """``matches`` over the words of many documents, as places in ``hashes``.

        Only runs of words that all occur in items can match; NumPy finds them.
        """
        if not len(self.vocabulary) or not len(hashes):
            return
        low = np.uint64((1 << FILTER_BITS) - 1)
        seen = np.zeros(1 << FILTER_BITS, dtype=bool)
        seen[self.vocabulary & low] = True
        places = np.flatnonzero(seen[hashes & low])
        codes = np.searchsorted(self.vocabulary, hashes[places])
        codes[codes == len(self.vocabulary)] = 0
        known = self.vocabulary[codes] == hashes[places]
        places, codes = places[known], codes[known]
        if not len(places):
            return
        breaks = np.flatnonzero((np.diff(places) != 1) | (np.diff(rows[places]) != 0)) + 1
        starts, ends = np.r_[0, breaks], np.r_[breaks, len(places)]
        long = ends - starts >= self.shortest
        for a, b in zip(starts[long].tolist(), ends[long].tolist()):
            at = int(places[a])
            for first, end, items in self.matches(codes[a:b].tolist()):
                yield at + first, at + end, items


def store_automata(items: DataFrame, window: int = WINDOW, limit: int = AUTOMATON_WORDS) -> DataFrame:
    """A table of pickled automata of at most ``limit`` words each (or one item) over ``item_id``, ``text``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(ItemAutomaton.build(group, window))], pa.binary())],
                                              ["automaton"])

        group, size, current = [], 0, None
        for batch in bounded(batches, "text"):
            words = hash_words(batch.column("text"), LETTERS_AND_DIGITS)
            shares, ids = batch.column("share").to_pylist(), batch.column("item_id").to_pylist()
            for share, item, start, end in zip(shares, ids, words.bounds[:-1], words.bounds[1:]):
                if group and (share != current or size + end - start > limit):
                    yield made()
                    group, size = [], 0
                current = share
                group.append((item, words.hashes[start:end]))
                size += end - start
        if group:
            yield made()

    texts = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Shares, not partitions, decide how many automata there are: each costs a pass over the texts.
    share = F.pmod(F.xxhash64("item_id", "text"), F.lit(1 + size // (WORD_BYTES * limit)))
    dealt = texts.withColumn("share", share).repartition("share").sortWithinPartitions("share")
    return stored(dealt.mapInArrow(build, "automaton binary").withColumn("number", F.monotonically_increasing_id()), "automata")


def _hits(texts: pa.Array, automaton: ItemAutomaton, known: pa.Array | None = None) -> tuple[np.ndarray, np.ndarray, list[set]]:
    """Word bounds per document, hit flag per word and items per document, with the hits ``known`` before."""
    words = hash_words(texts, LETTERS_AND_DIGITS)
    rows = words.rows()
    hit = np.zeros(len(rows), dtype=bool)
    items: list[set] = [set() for _ in words.counts]
    for first, end, found in automaton.scan(words.hashes, rows):
        hit[first:end] = True
        items[int(rows[first])].update(found)
    for i in np.flatnonzero(known.is_valid()).tolist() if known is not None else ():
        for span in known[i].as_py():
            hit[words.bounds[i] + span["first"]:words.bounds[i] + span["end"]] = True
            items[i].update(span["items"])
    return words.bounds, hit, items


def _runs(hit: np.ndarray) -> list[tuple[int, int]]:
    """First and one past last place of each run of hit words."""
    edges = np.flatnonzero(np.diff(np.r_[False, hit, False].astype(np.int8))).tolist()
    return list(zip(edges[::2], edges[1::2]))


def _find(automaton):
    """What one automaton hits: the runs of hit words of a document, the first of them with its items."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("items", pa.list_(pa.string()))]))
        for batch in bounded(batches, "text"):
            bounds, hit, items = _hits(batch.column("text"), automaton.value)
            rows = np.flatnonzero(np.diff(np.r_[0, np.cumsum(hit)][bounds]))
            found = [[{"first": a, "end": b, "items": [] if k else sorted(items[i], key=str)}
                      for k, (a, b) in enumerate(_runs(hit[bounds[i]:bounds[i + 1]]))] for i in rows.tolist()]
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(rows)), pa.array(found, kind)], ["key", "found"])

    return find


def _prepare(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int, limit: int, column: str):
    """``docs`` with what all automata but the last hit, as ``column``; and the last one, broadcast."""
    automata = store_automata(items, window, limit)
    numbers = [r.number for r in automata.select("number").collect()]

    def sent(number: int):
        return spark.sparkContext.broadcast(pickle.loads(automata.where(F.col("number") == number).first().automaton))

    if len(numbers) < 2:
        last = sent(numbers[0]) if numbers else spark.sparkContext.broadcast(ItemAutomaton(window))
        return docs.withColumn(column, F.lit(None).cast(FOUND)), last
    key, hit_key = unused(docs, "_key"), unused(docs, "_hit_key")
    keyed = docs.withColumn(key, F.xxhash64(F.col("doc_id"), F.col("text").cast("string")))
    texts, folder = keyed.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text")), work_folder(spark, "hits")
    for number in numbers[:-1]:
        automaton = sent(number)
        texts.mapInArrow(_find(automaton), f"key long, found {FOUND}").write.parquet(f"{folder}/automaton={number}")
        automaton.destroy()
    # Repeated documents have the same hits.
    hits = spark.read.schema(f"key long, found {FOUND}").parquet(folder).groupBy(F.col("key").alias(hit_key)).agg(
        F.flatten(F.collect_set("found")).alias(column))
    return keyed.join(hits, keyed[key] == hits[hit_key], "left").drop(key, hit_key), sent(numbers[-1])


def contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = WINDOW,
                  limit: int = AUTOMATON_WORDS) -> DataFrame:
    """For each document its number of words, of hit words, and the items it holds."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known, automaton = _prepare(spark, texts, items, window, limit, "found")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            bounds, hit, found = _hits(batch.column("text"), automaton.value, batch.column("found"))
            names = [sorted(i for i in s if i is not None) for s in found]
            n_hit = np.diff(np.r_[0, np.cumsum(hit)][bounds])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(bounds), pa.int64()), pa.array(n_hit, pa.int64()),
                pa.array(names, pa.list_(pa.string()))], ["doc_id", "n_words", "n_hit", "item_ids"])

    return known.mapInArrow(judge, "doc_id long, n_words long, n_hit long, item_ids array<string>")


def remove_contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = WINDOW,
                         coverage: float = 0.5, limit: int = AUTOMATON_WORDS) -> DataFrame:
    """Cut contaminated spans out of ``text``; documents of which more than
    ``coverage`` of the words are hit go.  All columns stay as they are otherwise."""
    known, automaton = _prepare(spark, docs, items, window, limit, unused(docs, "_found"))
    place = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in bounded(batches, "text"):
            batch = whole.select(range(whole.num_columns - 1))
            bounds, hit, _ = _hits(batch.column(place), automaton.value, whole.column(whole.num_columns - 1))
            n_hit = np.diff(np.r_[0, np.cumsum(hit)][bounds])
            if n_hit.any():
                texts = batch.column(place).to_pylist()
                for i in np.flatnonzero(n_hit).tolist():
                    texts[i] = without_words(texts[i], hit[bounds[i]:bounds[i + 1]])
                columns = list(batch.columns)
                columns[place] = pa.array(texts, batch.schema.field(place).type)
                keep = pa.array(n_hit <= coverage * np.diff(bounds))
                batch = pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(keep)
            yield batch

    return known.mapInArrow(clean, docs.schema)


def without_words(text: str, hit: np.ndarray) -> str:
    """``text`` without each run of hit words and what stands between them."""
    data, kept, at = text.encode(), [], 0
    spans = [m.span() for m in WORD.finditer(data)]
    for first, end in _runs(hit):
        kept.append(data[at:spans[first][0]])
        at = spans[end - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How far each document repeats benchmark items, for ``documents`` and ``benchmark``."""
    found = contamination(spark, spark.read.parquet(f"{root}/documents.parquet"),
                          spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
