"""Exact SentencePiece BPE encoding by backtracking, and decoding.

BPE merges the best-ranked pair of neighbours again and again.  The same result
comes faster from left to right: at each position take the longest vocabulary
piece that matches (an Aho-Corasick automaton finds all matches of a segment in
one pass) and keep it if the piece before it and this one are *compatible*,
that is, if merging the characters of both would give exactly these two pieces.
That is checked by merging again along the seam: at no point may what has formed
on its left join with what has formed on its right.  Otherwise try the next shorter match, and if none is left, step back
one piece.  A bit field remembers positions from which no encoding exists, so
no position is tried twice.

No piece has a space after another character, so a text falls into segments,
each a run of spaces with the word after it, that encode on their own.  Words
repeat, so each task keeps the ids of the segments it has seen in a table of
bounded size.  Runs of two spaces or more are merged from scratch, because
the pieces made of spaces share one rank.

Null and empty texts have no ids.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from itertools import filterfalse

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflux.llm.batches import bounded, forget

SPACE = "▁"
SEGMENTS = re.compile(r"\n[^ \n]*| *[^ \n]+| +")
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64
NEVER = float("inf")

# The library writes one replacement character for each byte that is not UTF-8.
codecs.register_error("each_byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


class PieceCodec:
    """Encoder and decoder for one BPE model with byte fallback and no normalisation."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.unknown = model.unk_id()
        self.ids, self.ranks, self.bytes, self.texts = {}, {}, {}, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.bytes[value] = i
                self.texts.append(chr(value) if value < 128 else None)
            elif model.is_control(i) or model.is_unknown(i):
                self.texts.append("" if model.is_control(i) else " ⁇ ")
            else:
                self.ids[piece], self.ranks[piece] = i, -model.get_score(i)
                self.texts.append(piece.replace(SPACE, " "))
        if any("\n" in p and len(p) > 1 or SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("a piece of this model crosses the end of a word or line")
        self.values = {i: b for b, i in self.bytes.items()}
        self.seams: dict[str, tuple[list, list] | None] = {}
        self.halves: dict[str, tuple[str, str]] = {}
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) == 1 or self.merge(piece) == [piece]:
                self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        self.compatible: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces of ``text`` by merging neighbours, best rank first, then leftmost."""
        parts: list[str | None] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                joined = parts[i] + parts[after[i]]
                if joined in self.ranks:
                    heapq.heappush(queue, (self.ranks[joined], i, joined))

        for i in range(len(parts) - 1):
            offer(i)
        while queue:
            _, i, joined = heapq.heappop(queue)
            if parts[i] is None or after[i] >= len(parts) or parts[i] + parts[after[i]] != joined:
                continue
            gone = after[i]
            if joined not in self.halves:
                self.halves[joined] = parts[i], parts[gone]
            parts[i], parts[gone] = joined, None
            after[i] = after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p is not None]

    def seam(self, piece: str) -> tuple[list, list] | None:
        """What stands at the left and at the right end of ``piece`` while it forms,
        each with the rank of the merge that makes it; None if ranks are out of order."""
        if piece not in self.seams:
            if piece not in self.halves:
                found = [(piece, -1.0)], [(piece, -1.0)]
            else:
                left, right = (self.seam(half) for half in self.halves[piece])
                rank = self.ranks[piece]
                ordered = left and right and max(left[0][-1][1], right[1][-1][1]) < rank
                found = ([*left[0], (piece, rank)], [*right[1], (piece, rank)]) if ordered else None
            self.seams[piece] = found
        return self.seams[piece]

    def fits(self, left: str, right: str) -> bool:
        """Would the characters of both pieces merge into exactly these two?"""
        before, behind = self.seam(left), self.seam(right)
        if before is None or behind is None:
            return self.merge(left + right) == [left, right]
        ends, starts, i, j = before[1], behind[0], 0, 0
        while True:
            next_end = ends[i + 1][1] if i + 1 < len(ends) else NEVER
            next_start = starts[j + 1][1] if j + 1 < len(starts) else NEVER
            rank = self.ranks.get(ends[i][0] + starts[j][0])
            if rank is not None and rank < next_end and rank <= next_start:
                return False  # of equal merges the leftmost comes first
            if next_end <= next_start:
                if next_end == NEVER:
                    return True
                i += 1
            else:
                j += 1

    def agree(self, left: str, right: str) -> bool:
        """``fits``, remembered."""
        found = self.compatible.get((left, right))
        if found is None:
            forget(self.compatible, REMEMBERED)
            found = self.compatible[left, right] = self.fits(left, right)
        return found

    def pieces(self, text: str) -> list[str]:
        """The pieces of one segment; a character outside the vocabulary is one piece."""
        if text.startswith(SPACE * 2):
            return self.merge(text)
        longest = [piece for _, piece in self.matches.iter_long(text)]
        if "".join(longest) == text and all(map(self.agree, longest, longest[1:])):
            return longest
        options: list[list[str]] = [[] for _ in text]
        for end, piece in self.matches.iter(text):
            options[end + 1 - len(piece)].append(piece)  # shorter ones come first
        failed = bytearray(len(text) // 8 + 1)
        taken: list[str] = []
        at = 0
        while at < len(text):
            choices = options[at]
            if not choices and text[at] not in self.ids:
                taken.append(text[at])
                at += 1
                continue
            while choices:
                piece = choices.pop()
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and (not taken or self.agree(taken[-1], piece)):
                    taken.append(piece)
                    at = end
                    break
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(taken.pop())
                continue
        return taken

    def segment(self, key: str) -> bytes:
        """Ids of one segment as 32-bit integers.  ``key`` is the segment without its
        first space; one that begins with a line end has none."""
        if key[:1] == "\n":
            pieces = ["\n", *self.pieces(key[1:])]
        else:
            pieces = self.pieces(SPACE + key.replace(" ", SPACE))
        ids: list[int] = []
        for piece in pieces:
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.bytes:
                ids += [self.bytes[b] for b in piece.encode()]
            else:
                ids.append(self.unknown)
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text."""
        if not text:
            return np.empty(0, np.int32)
        text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " ":
            keys = [s if s[0] == "\n" else s[1:] for s in SEGMENTS.findall(" " + text)]
        else:
            keys = text.replace("\n", " \n").split(" ")
        known = self.known
        new = set(filterfalse(known.__contains__, keys))
        for key in new:
            known[key] = self.segment(key)
        ids = np.frombuffer(b"".join(map(known.__getitem__, keys)), np.int32)
        for key in new:
            if len(key) > LONGEST_REMEMBERED:
                del known[key]
        forget(known, REMEMBERED)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts first."""
        texts = self.texts
        parts = [texts[i] for i in ids]
        if None in parts:
            parts = self._with_bytes(ids, parts)
        text = "".join(parts)
        return text[1:] if text[:1] == " " and ids[0] not in self.values else text

    def _with_bytes(self, ids: list[int], parts: list[str | None]) -> list[str]:
        out, run = [], bytearray()
        for i, part in zip(ids, parts):
            if part is None:
                run.append(self.values[i])
                continue
            if run:
                out.append(run.decode("utf-8", "each_byte"))
                run = bytearray()
            out.append(part)
        return [*out, run.decode("utf-8", "each_byte")]


_CODECS: dict[str, PieceCodec] = {}


def codec(model_file: str) -> PieceCodec:
    """The codec of a model, made once in each Python process."""
    if model_file not in _CODECS:
        _CODECS[model_file] = PieceCodec(model_file)
    return _CODECS[model_file]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, the ``ids`` of the whole text, and their number ``n_tokens``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_file)
        for batch in bounded(batches, "text"):
            ids = [pieces.encode(t) for t in batch.column("text").to_pylist()]
            counts = np.array([len(i) for i in ids], np.int64)
            offsets = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids))),
                 pa.array(counts)], ["doc_id", "ids", "n_tokens"])

    return _texts(docs).mapInArrow(encode, "doc_id long, ids array<int>, n_tokens long")


def digest_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode each whole text, decode the ids again, and return digests of both."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_file)
        names = [str(i) for i in range(len(pieces.texts))]
        for batch in bounded(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                ids = pieces.encode(text).tolist()
                rows.append((len(ids), hashlib.sha256(",".join([names[i] for i in ids]).encode()).hexdigest(),
                             hashlib.sha256(pieces.decode(ids).encode()).hexdigest()))
            n, of_ids, of_text = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(of_ids), pa.array(of_text)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(docs).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def model_path() -> str:
    """The model of this library's jobs, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_token_digests(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and decoded texts of ``documents``."""
    return digest_documents(spark.read.parquet(f"{root}/documents.parquet"), model_file or model_path())
