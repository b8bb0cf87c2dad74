"""Words of whole texts as 64-bit hashes, for a batch of documents at a time.

Several operators compare documents word by word.  Doing that on Python strings
costs an object per word; here one Arrow batch is one byte array, and NumPy
finds the words and hashes them without a Python loop over words or documents.

A word is a run of bytes that ``WordRule`` does not call a separator.  All
separators are ASCII, so working on UTF-8 bytes gives the same words as working
on characters.  The hash is a polynomial over random byte values, finished with
a mixing step; it depends on the bytes of the word alone, so every task and
every run gives a word the same value.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


@dataclass(frozen=True)
class WordRule:
    """Which bytes separate words, and whether A-Z count as a-z."""

    separators: bytes
    lower: bool = False

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Per byte value: is it part of a word, and its random 64-bit value."""
        inside = np.ones(256, dtype=bool)
        inside[list(self.separators)] = False
        values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
        if self.lower:
            values[65:91] = values[97:123]
            inside[65:91] = inside[97:123]
        return inside, values * inside


WHITE_SPACE = bytes([32, *range(9, 14)])
PLAIN_WORDS = WordRule(WHITE_SPACE)
FOLDED_WORDS = WordRule(WHITE_SPACE, lower=True)
LETTERS_AND_DIGITS = WordRule(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]), lower=True)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(32)
    return h


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = np.full(max(n, 1), np.uint64(base & _MASK))
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = powers(_BASE, CHUNK)
_DOWN = powers(pow(_BASE, -1, 1 << 64), CHUNK)


@dataclass
class Words:
    """The words of a batch: ``hashes`` in text order; document ``i`` has those
    from ``bounds[i]`` up to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0 or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def hash_words(column: pa.Array | pa.ChunkedArray, rule: WordRule) -> Words:
    """Hash every word of every text.  Null and empty texts have no words."""
    inside_of, value_of = rule.tables()
    data, offsets = text_bytes(column)
    row_starts = np.unique(offsets[:-1][offsets[:-1] < offsets[1:]])
    found, places = [], []
    at = 0
    while at < len(data):
        end = _cut(data, at, row_starts, inside_of)
        part = data[at:end]
        inside = inside_of[part]
        before = np.empty_like(inside)
        before[0] = False
        before[1:] = inside[:-1]
        firsts = row_starts[np.searchsorted(row_starts, at):np.searchsorted(row_starts, end)] - at
        before[firsts] = False  # a word ends with its document
        starts = np.flatnonzero(inside & ~before)
        if len(starts):
            up, down = (_UP, _DOWN) if len(part) <= CHUNK else (powers(_BASE, len(part)), powers(int(_DOWN[1]), len(part)))
            terms = value_of[part]
            terms *= up[:len(part)]
            found.append(np.add.reduceat(terms, starts) * down[starts])  # separators add nothing
            places.append(starts + at)
        at = end
    if not found:
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    return Words(mix(np.concatenate(found)), np.searchsorted(np.concatenate(places), offsets))


def _cut(data: np.ndarray, at: int, row_starts: np.ndarray, inside_of: np.ndarray) -> int:
    """Where the chunk that begins at ``at`` ends: never within a word."""
    end = at + CHUNK
    if end >= len(data):
        return len(data)
    row = np.searchsorted(row_starts, end, side="right") - 1
    if row_starts[row] > at:
        return int(row_starts[row])
    gaps = np.flatnonzero(~inside_of[data[at:end]])
    if len(gaps):
        return at + int(gaps[-1]) + 1
    while end < len(data):  # one word longer than a chunk
        gaps = np.flatnonzero(~inside_of[data[end:end + CHUNK]])
        following = row_starts[row + 1] if row + 1 < len(row_starts) else len(data)
        stop = end + int(gaps[0]) if len(gaps) else end + CHUNK
        if len(gaps) or stop >= following:
            return int(min(stop, following))
        end = stop
    return len(data)


def window_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``length`` words that lies within one document, and
    the index of its first word."""
    n = len(words.hashes)
    if n < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(n - length + 1, np.uint64)
    for k in range(length) if length <= 8 else ():
        total += words.hashes[k:n - length + 1 + k] * np.uint64(pow(_BASE, k + 1, 1 << 64))
    if length > 8:
        total = _long_windows(words.hashes, length)
    last = np.repeat(words.bounds[1:], words.counts)[:n - length + 1]
    firsts = np.flatnonzero(np.arange(n - length + 1) + length <= last)
    return mix(total[firsts]), firsts


def _long_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Sum of hash * base ** place over each window, by doubling."""
    n, total, done, level, width = len(hashes), None, 0, hashes * np.uint64(_BASE), 1
    while True:
        if length & width:
            step = np.uint64(pow(_BASE, done, 1 << 64))
            part = level[done:done + n - length + 1] * step
            total = part if total is None else total + part
            done += width
        if done == length:
            return total
        level = level[:-width] + level[width:] * np.uint64(pow(_BASE, width, 1 << 64))
        width *= 2
