"""Small helpers for tasks that work on whole groups of sorted rows with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Pairs of rows that a task holds at a time.
HELD_PAIRS = 1 << 20
# Pairs in a block of equally large groups; its arrays fit a processor's cache.
BLOCK_PAIRS = 1 << 16


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """The rows in tables that never part a group.  Rows with equal ``keys`` follow each other, none is null."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy() for k in keys])
        starts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        if held and (values[:, 0] != last).any():
            yield pa.Table.from_batches(held)
            held = []
        if len(starts):
            yield pa.Table.from_batches([*held, batch.slice(0, starts[-1])])
            held = []
        held.append(batch.slice(starts[-1] if len(starts) else 0))
        last = values[:, -1]
    if held:
        yield pa.Table.from_batches(held)


def runs(*keys: np.ndarray) -> np.ndarray:
    """Start and end of each run of rows with equal ``keys``."""
    moved = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    starts = np.concatenate([[0], np.flatnonzero(moved) + 1])
    return np.column_stack([starts, np.append(starts[1:], len(keys[0]))])


def pairs_in_groups(*keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each row with every row of its group, all pairs of a row at once, about ``HELD_PAIRS`` at a time."""
    groups = runs(*keys)
    sizes = groups[:, 1] - groups[:, 0]
    starts, sizes = np.repeat(groups[:, 0], sizes), np.repeat(sizes, sizes)
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        done = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, done + HELD_PAIRS, side="right")))
        n = sizes[first:last]
        own = np.repeat(np.arange(first, last), n)
        yield own, np.arange(len(own)) - np.repeat(ends[first:last] - n - done, n) + starts[own]
        first = last


def equal_groups(*keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of groups of one size, a group in each line, and all rows of their groups, about ``BLOCK_PAIRS`` pairs
    at a time.  So arrays of one shape hold the pairs of many small groups, or of a part of a large one."""
    groups = runs(*keys)
    sizes = groups[:, 1] - groups[:, 0]
    for size in np.unique(sizes):
        starts = groups[sizes == size, 0]
        rows = min(size, max(1, BLOCK_PAIRS // size))
        count = max(1, BLOCK_PAIRS // (rows * size))
        for first in range(0, len(starts), count):
            group = starts[first:first + count, None] + np.arange(size)
            for row in range(0, size, rows):
                yield group[:, row:row + rows], group
