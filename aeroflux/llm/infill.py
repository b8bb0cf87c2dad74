"""Fill-in-the-middle training texts, cut at exact ranks of an indexable skip list.

A text is a row of *units*: code points, or whatever a pattern matches.  Two cut
ranks, drawn from a hash of the document's id, part it into prefix, middle and
suffix, and the parts are put in another order behind the markers ``<P>``, ``<S>``
and ``<M>``, so that a model learns to write a middle from what surrounds it.

To find where a rank lies in the text, its units are put under a skip list: each
lane steps over ``STRIDE`` entries of the lane below, and each entry knows how
many units and how many code points it spans.  Going down from the top lane and
adding up widths reaches any rank in a few steps, however long the text is and
however uneven its units are.

Null and empty texts, texts that hold a marker, and a tenth of the others stay as
they are (form ``plain``).  Draws depend on the id alone, so repeated rows are cut
alike if their texts are equal; a null id is drawn as if it were empty.  Columns other
than ``doc_id`` and ``text`` are left out, so none can clash.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflux.llm.batches import bounded

PREFIX, SUFFIX, MIDDLE = MARKERS = "<P>", "<S>", "<M>"
STRIDE = 32
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
_FORMED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class SkipList:
    """Where units begin in a text, by rank.  ``widths`` are the code points of each unit."""

    def __init__(self, widths: np.ndarray):
        self.units = len(widths)
        # Lanes from the bottom up: (units, code points) that each entry spans.
        self.lanes = [(np.ones(len(widths), np.int64), widths.astype(np.int64))]
        while len(self.lanes[-1][0]) > STRIDE:
            firsts = np.arange(0, len(self.lanes[-1][0]), STRIDE)
            self.lanes.append(tuple(np.add.reduceat(w, firsts) for w in self.lanes[-1]))

    def offset(self, rank: int) -> int:
        """The code points before unit number ``rank``; ``rank`` may be the number of units."""
        if not 0 <= rank <= self.units:
            raise IndexError(rank)
        passed, at = 0, 0
        for units, points in reversed(self.lanes):
            at *= STRIDE
            while rank and at < len(units) and units[at] <= rank:
                rank -= int(units[at])
                passed += int(points[at])
                at += 1
        return passed


def unit_widths(text: str, unit: str | None) -> np.ndarray:
    """Code points of each unit of ``text``.  ``unit`` is a pattern; what lies between two
    matches belongs to the later one and the rest to the last.  None means single code points."""
    if unit is None:
        return np.ones(len(text), np.int64)
    ends = np.fromiter((m.end() for m in re.finditer(unit, text) if m.end() > m.start()), np.int64)
    if len(ends):
        ends[-1] = len(text)
    return np.diff(ends, prepend=0)


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the document's id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return np.frombuffer(digest, ">u4", 4).tolist()


def rearranged(text: str, drawn: list[int], unit: str | None) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, code points of prefix and middle (None if plain) and the new text."""
    widths = unit_widths(text, unit)
    n = len(widths)
    if not n or any(m in text for m in MARKERS) or drawn[2] % 100 >= 100 - PLAIN_PERCENT:
        return n, "plain", None, None, text
    units = SkipList(widths)
    first, second = (units.offset(rank) for rank in sorted(d % (n + 1) for d in drawn[:2]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if drawn[3] % 100 < SUFFIX_FIRST_PERCENT:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return n, form, first, second - first, output


def infill_documents(docs: DataFrame, seed: int = 1, unit: str | None = None) -> DataFrame:
    """``doc_id``, the number of units ``n``, ``form`` (plain, psm or spm), the code points of
    prefix and middle, and the rearranged text ``output`` of each row."""

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            ids = batch.column("doc_id").to_pylist()
            rows = [rearranged(text or "", draws(i, seed), unit)
                    for i, text in zip(ids, batch.column("text").to_pylist())]
            n, form, prefix, middle, output = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output)],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(rearrange, _FORMED)


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text that was rearranged, from the new text and its form."""
    parts = F.split(F.col(output), "|".join(MARKERS), -1)
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(F.col(output)))


def infill_digests(spark: SparkSession, root: str) -> DataFrame:
    """Where each of ``documents`` is cut, with digests of its new text and of the text restored from it."""
    formed = infill_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return formed.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                         F.sha2("output", 256).alias("output_sha256"),
                         F.sha2(restored_text(), 256).alias("restored_sha256"))
