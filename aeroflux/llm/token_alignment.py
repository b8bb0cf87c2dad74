"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut the same bytes, so the places where tokens of both end part a text
into *groups* that stand for each other, and each stretch between two neighbouring ends
lies in exactly one token of either side: such a pair of tokens is *linked*.

A range of a text's bytes gives a ``Fragment``: the tokens before its first common end, which
may belong to a group that began earlier, the groups that are closed, and the tokens after its last
common end.  Joining two neighbouring fragments closes the group at their seam.  Joining is associative,
so the ranges of a very long document are dealt over tasks and joined level by level, ``FAN``
at a time.  Documents of up to ``RANGE_BYTES`` are one range and need no joining.

Neither tokenizer looks across a space that follows a visible character, so texts are cut there;
each distinct stretch is encoded once and remembered, up to a bounded number.

Null and empty texts have no tokens, nor has a text that either tokenizer does not give back byte by byte.
Repeated rows are aligned and counted one by one.  Columns other than ``doc_id`` and ``text`` are
left out, so none can clash.
"""

from __future__ import annotations

import os
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aeroflux.llm.batches import bounded, forget, stored
from aeroflux.llm.words import text_bytes

RANGE_BYTES = 1 << 16
FAN = 16
REMEMBERED = 300_000
LONGEST_REMEMBERED = 64
# Statistics of so many linked pairs are sent to every task; more are joined by shuffling.
BROADCAST_PAIRS = 2_000_000
_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, groups string, "
            "links array<struct<pair: long, times: int>>")
_KEY = ["doc_id", "_hash", "_copies"]
_FRAGMENT = "doc_id long, _hash long, _copies long, _part long, _fragment binary"


# ---------------------------------------------------------------- fragments


@dataclass
class Tokens:
    """Ids of both sides and the byte of the text at which each token ends."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def part(self, after: int, until: int) -> Tokens:
        """The tokens that end after one byte and not after another."""
        i, j = np.searchsorted(self.a_ends, (after, until), side="right")
        k, m = np.searchsorted(self.b_ends, (after, until), side="right")
        return Tokens(self.a[i:j], self.a_ends[i:j], self.b[k:m], self.b_ends[k:m])

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate(p) for p in zip(vars(self).values(), vars(other).values())))


@dataclass
class Groups:
    """Closed groups: their number, their ids as text, and how often each pair is linked in them."""

    n_a: int
    n_b: int
    count: int
    text: str
    pairs: np.ndarray
    times: np.ndarray

    def __add__(self, other: Groups) -> Groups:
        pairs, places = np.unique(np.concatenate([self.pairs, other.pairs]), return_inverse=True)
        times = np.bincount(places, np.concatenate([self.times, other.times]), len(pairs)).astype(np.int64)
        return Groups(self.n_a + other.n_a, self.n_b + other.n_b, self.count + other.count,
                      self.text + other.text, pairs, times)


@dataclass
class Fragment:
    """What a range of bytes tells.  Without a common end, ``closed`` is None and all tokens are in ``head``."""

    head: Tokens
    closed: Groups | None
    tail: Tokens | None

    def __add__(self, other: Fragment) -> Fragment:
        if self.closed is None:
            return Fragment(self.head + other.head, other.closed, other.tail)
        if other.closed is None:
            return Fragment(self.head, self.closed, self.tail + other.head)
        return Fragment(self.head, self.closed + close(self.tail + other.head) + other.closed, other.tail)


@cache
def _names(size: int) -> list[str]:
    """Texts of ids: as the first of a group, the first of its second side, and any later one."""
    return [mark + str(i) for mark in ";|," for i in range(size)]


def close(tokens: Tokens) -> Groups:
    """The groups of tokens of which the last ones of both sides end together."""
    a, b = tokens.a.astype(np.int64), tokens.b.astype(np.int64)
    common = np.intersect1d(tokens.a_ends, tokens.b_ends, assume_unique=True)
    of_a, of_b = np.searchsorted(common, tokens.a_ends), np.searchsorted(common, tokens.b_ends)
    size = 1 << max(16, int(max(a.max(initial=0), b.max(initial=0))).bit_length())
    named_a = a + np.where(np.diff(of_a, prepend=-1) > 0, 0, 2 * size)
    named_b = b + np.where(np.diff(of_b, prepend=-1) > 0, size, 2 * size)
    order = np.argsort(np.concatenate([2 * of_a, 2 * of_b + 1]), kind="stable")
    text = "".join(map(_names(size).__getitem__, np.concatenate([named_a, named_b])[order].tolist()))
    ends = np.union1d(tokens.a_ends, tokens.b_ends)
    linked = a[np.searchsorted(tokens.a_ends, ends)] << 32 | b[np.searchsorted(tokens.b_ends, ends)]
    return Groups(len(a), len(b), len(common), text, *np.unique(linked, return_counts=True))


def fragment(tokens: Tokens) -> Fragment:
    """The fragment of the tokens that end in one range of bytes."""
    common = np.intersect1d(tokens.a_ends, tokens.b_ends, assume_unique=True)
    if not len(common):
        return Fragment(tokens, None, None)
    first, last = int(common[0]), int(common[-1])
    return Fragment(tokens.part(-1, first), close(tokens.part(first, last)), tokens.part(last, 1 << 62))


def whole(part: Fragment) -> Groups:
    """The groups of a whole document, at whose end tokens of both sides end."""
    return close(part.head) if part.closed is None else close(part.head) + part.closed


# ---------------------------------------------------------------- tokens


def cuts(data: np.ndarray) -> np.ndarray:
    """Where a text in UTF-8 may be cut: before a space after a visible character.

    Characters of two to four bytes that begin like a white space of Unicode do not count as visible.
    """
    space = data == 32
    one, two, three = (np.r_[np.zeros(n, np.uint8), data[:-n]] for n in (1, 2, 3))
    visible = (one > 32) & (one != 127)
    blank = (one >= 128) & ((two == 0xC2) | (three == 0xE2) & ((two == 0x80) | (two == 0x81))
                            | (three == 0xE1) & (two == 0x9A) | (three == 0xE3) & (two == 0x80))
    return space & visible & ~blank


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible ones stand for
    themselves, and the others follow from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PairEncoder:
    """Encodes texts that begin with a space by a byte-level BPE (side a) and a SentencePiece model
    that puts a space first (side b)."""

    def __init__(self, byte_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks share the cores already
        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True  # in a text they are text
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        values, count = _byte_values(), self.a.get_vocab_size()
        tokens = [self.a.id_to_token(i) or "" for i in range(count)]
        self.a_bytes = [bytes(values[c] for c in t) if all(c in values for c in t) else t.encode() for t in tokens]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, t)), np.int64) for t in (self.a_bytes, self.b_bytes))
        self.known: dict[str, tuple[bytes, bytes, bool]] = {}

    def learn(self, words: list[str]) -> None:
        of_a = [e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)]
        of_b = self.b.encode([w[1:] for w in words], num_threads=1)
        for word, a, b in zip(words, of_a, of_b):
            if word == " ":
                b = [self.b.piece_to_id("▁")]
            data = word.encode()
            same = data == b"".join([self.a_bytes[i] for i in a]) == b"".join([self.b_bytes[i] for i in b])
            self.known[word] = np.array(a, np.int32).tobytes(), np.array(b, np.int32).tobytes(), same

    def encode(self, texts: pa.Array) -> Iterator[Tokens | None]:
        """The tokens of each text; None if either side does not give its bytes back."""
        data, offsets = text_bytes(texts)
        begins = cuts(data)
        begins[offsets[:-1]] = True
        starts = np.flatnonzero(begins)
        words = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.r_[starts, len(data)].astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn([w for w in distinct if w not in self.known])
        coded = [self.known[w] for w in distinct]
        for word in filter(lambda w: len(w) > LONGEST_REMEMBERED, distinct):
            del self.known[word]
        forget(self.known, REMEMBERED)
        places, first_words = words.indices.to_numpy(), np.searchsorted(starts, offsets)
        different = np.r_[0, np.cumsum(~np.array([same for _, _, same in coded])[places])][first_words]
        (a, a_at), (b, b_at) = (_gather([c[side] for c in coded], places, first_words) for side in (0, 1))
        a_lengths, b_lengths = self.a_sizes[a], self.b_sizes[b]
        for i in range(len(texts)):
            own, other = slice(a_at[i], a_at[i + 1]), slice(b_at[i], b_at[i + 1])
            yield None if different[i] < different[i + 1] else Tokens(
                a[own], np.cumsum(a_lengths[own]), b[other], np.cumsum(b_lengths[other]))


def _gather(coded: list[bytes], places: np.ndarray, first_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in order, and where those of each text begin."""
    sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
    pool, firsts = np.frombuffer(b"".join(coded), np.int32), np.cumsum(sizes) - sizes
    ends = np.r_[0, np.cumsum(sizes[places])]
    return pool[np.repeat(firsts[places] - ends[:-1], sizes[places]) + np.arange(ends[-1])], ends[first_words]


@cache
def pair_encoder(byte_file: str, piece_file: str) -> PairEncoder:
    """The encoder of two files, made once in each Python process."""
    return PairEncoder(byte_file, piece_file)


# ---------------------------------------------------------------- documents


def _aligned(ids: pa.Array, found: list[Groups | None]) -> pa.RecordBatch:
    none = np.empty(0, np.int64)
    found = [g or Groups(0, 0, 0, "", none, none) for g in found]
    links = pa.StructArray.from_arrays(
        [pa.array(np.concatenate([none, *(g.pairs for g in found)])),
         pa.array(np.concatenate([none, *(g.times for g in found)]).astype(np.int32))], ["pair", "times"])
    ends = np.cumsum([0, *(len(g.pairs) for g in found)]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [ids, *(pa.array([getattr(g, c) for g in found], pa.int64()) for c in ("n_a", "n_b", "count")),
         pa.array([g.text[1:] for g in found], pa.string()), pa.ListArray.from_arrays(pa.array(ends), links)],
        ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])


def _ranges(texts: DataFrame) -> DataFrame:
    """Long texts in ranges of about ``RANGE_BYTES``, each with its number and first byte."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            for i in range(batch.num_rows):
                data, _ = text_bytes(batch.column("text").slice(i, 1))
                allowed = np.flatnonzero(cuts(data))
                wanted = np.searchsorted(allowed, np.arange(RANGE_BYTES, len(data), RANGE_BYTES))
                starts = np.unique(np.r_[0, allowed[wanted[wanted < len(allowed)]]]).astype(np.int64)
                pieces = pa.LargeStringArray.from_buffers(
                    len(starts), pa.py_buffer(np.r_[starts, len(data)]), pa.py_buffer(data))
                n = len(starts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(c)[i].as_py()] * n, pa.int64()) for c in ("doc_id", "_hash")]
                    + [pa.array(np.arange(n)), pa.array(starts), pieces.cast(pa.string())],
                    ["doc_id", "_hash", "_part", "_start", "text"])

    return texts.withColumn("_hash", F.xxhash64("text")).mapInArrow(
        cut, "doc_id long, _hash long, _part long, _start long, text string")


def _long_documents(texts: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``align_documents`` of long texts, whose ranges are dealt over tasks and joined in a tree."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(byte_file, piece_file)
        for batch in bounded(batches, "text"):
            found = []
            for tokens, start in zip(encoder.encode(batch.column("text")), batch.column("_start").to_pylist()):
                if tokens is not None:
                    tokens.a_ends += start
                    tokens.b_ends += start
                found.append(pickle.dumps(tokens and fragment(tokens)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (*_KEY, "_part")), pa.array(found, pa.binary())],
                                             [*_KEY, "_part", "_fragment"])

    def join(table: pa.Table) -> pa.Table:
        parts = [pickle.loads(f) for f in table.sort_by("_at").column("_fragment").to_pylist()]
        joined = None if any(p is None for p in parts) else reduce(lambda x, y: x + y, parts)
        first = table.slice(0, 1).select([*_KEY, "_part"])
        return first.append_column("_fragment", pa.array([pickle.dumps(joined)], pa.binary()))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                joined = pickle.loads(batch.column("_fragment")[i].as_py())
                for _ in range(batch.column("_copies")[i].as_py()):
                    yield _aligned(batch.column("doc_id").slice(i, 1), [joined and whole(joined)])

    # Grouping deals the ranges over tasks, and leaves one of each for rows that repeat.
    parts = _ranges(texts).groupBy("doc_id", "_hash", "_part", "_start", "text").agg(F.count(F.lit(1)).alias("_copies"))
    fragments = parts.mapInArrow(encode, _FRAGMENT)
    left = -(-(texts.agg(F.max(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES)
    while left > 1:
        numbered = fragments.withColumn("_at", F.col("_part")).withColumn("_part", F.expr(f"_part div {FAN}"))
        fragments = numbered.groupBy(*_KEY, "_part").applyInArrow(join, _FRAGMENT)
        left = -(-left // FAN)
    return fragments.mapInArrow(finish, _ALIGNED)


def align_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """For each row of ``docs``, the number of tokens of both sides and of groups, the ``groups`` as text
    (``a1,a2|b1;a3|b2,b3``), and the ``links``: each linked pair, as id of a times 2**32 plus id of b,
    with the number of times that it is linked."""
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    length = F.octet_length(F.coalesce("text", F.lit("")))
    texts = given.withColumn("text", F.when(length > 0, F.concat(F.lit(" "), "text")))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(byte_file, piece_file)
        for batch in bounded(batches, "text", 1 << 20):
            some = pc.is_valid(batch.column("text"))
            tokens = encoder.encode(batch.column("text").filter(some))
            found = (next(tokens) if s else None for s in some.to_pylist())
            yield _aligned(batch.column("doc_id"), [t and close(t) for t in found])

    short = texts.filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= RANGE_BYTES).mapInArrow(align, _ALIGNED)
    return short.unionByName(_long_documents(texts.filter(F.octet_length("text") > RANGE_BYTES), byte_file, piece_file))


def pair_statistics(aligned: DataFrame) -> DataFrame:
    """For each linked ``pair``, how many rows of ``aligned`` hold it (``held``), and whether that is the most
    of all pairs with its id of side a (``best``)."""
    held = aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("held"))
    of_a = Window.partitionBy(F.shiftright("pair", 32))
    return held.withColumn("best", F.col("held") == F.max("held").over(of_a))


def alignment_digests(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers lie over each of ``documents``, and how common their links are.

    ``folder`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; it defaults to ``TOKENIZER_DIR``.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    aligned = align_documents(spark.read.parquet(f"{root}/documents.parquet"),
                              os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rows = stored(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links",
                                 F.monotonically_increasing_id().alias("_row")), "alignment")
    pairs = stored(pair_statistics(rows), "pairs")
    if pairs.count() <= BROADCAST_PAIRS:
        pairs = F.broadcast(pairs)
    linked = rows.select("_row", F.inline("links")).join(pairs, "pair")
    sums = linked.groupBy("_row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("held")).alias("count_sum"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    return rows.drop("links").join(sums, "_row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *counts, "groups_sha256")
