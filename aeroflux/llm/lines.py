"""Removal of repeated passages by overlapping windows of three lines.

A window is three consecutive non-empty lines of one document.  Of each window
that occurs more than once in the corpus, the first occurrence stays (smallest
doc_id, then first place) and the lines of all later ones go; overlapping
windows merge, so a repeated passage of any length from three lines on goes as
a whole.

Null and empty texts, and texts of fewer than three lines, stay as they are.
Rows with the same doc_id and text are told apart by nothing, so they keep or
lose the same lines.  A null doc_id comes before all others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflux.llm.batches import bounded, stored, unused
from aeroflux.llm.words import WordRule, hash_words, window_hashes

LINES_IN_WINDOW = 3
LINES = WordRule(b"\r\n")
WITH_END = re.compile(r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+")
LAST_END = re.compile(r"(?:\r\n|\r|\n)\Z")


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text"):
        lines = hash_words(batch.column("text"), LINES)
        hashes, firsts = window_hashes(lines, LINES_IN_WINDOW)
        rows = lines.rows()[firsts]
        at = pa.array(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), batch.column("doc_id").take(at), batch.column("text_key").take(at),
             pa.array((firsts - lines.bounds[rows]).astype(np.int32))], ["window", "doc_id", "text_key", "place"])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and the ``places`` of windows that occurred before."""
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.xxhash64("text").alias("text_key"))
    windows = stored(keyed.mapInArrow(_windows, "window long, doc_id long, text_key long, place int"), "windows")
    here = F.struct("doc_id", "text_key", "place")
    # Stored, so that the join below deals both sides anew and can split a window
    # that very many documents share.
    repeated = stored(windows.groupBy("window").agg(F.min(here).alias("first"), F.count("*").alias("n"))
                      .where("n > 1").drop("n"), "repeated")
    later = windows.join(repeated, "window").where(~here.eqNullSafe(F.col("first")))
    return later.groupBy("doc_id", "text_key").agg(F.collect_set("place").alias("places"))


def without_lines(text: str, places: list[int]) -> tuple[str, int, int]:
    """``text`` without the lines that the windows at ``places`` cover, its number
    of non-empty lines, and how many of them went.  A line goes with its end; the others keep theirs."""
    gone = {p + k for p in places for k in range(LINES_IN_WINDOW)}
    kept, at, line = [], 0, ""
    for line in WITH_END.findall(text):
        filled = line[0] not in "\r\n"
        if not filled or at not in gone:
            kept.append(line)
        at += filled
    left = "".join(kept)
    if at - 1 in gone and line[-1] not in "\r\n":
        left = LAST_END.sub("", left)  # the text still ends without a line end
    return left, at, len(gone)


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and two more columns (long):
    the number of non-empty lines, and how many went."""
    names = docs.columns
    id_, key, found = (unused(docs, c) for c in ("_id", "_key", "_places"))
    places = repeated_lines(docs).toDF(id_, key, found)
    joined = docs.join(places, docs.doc_id.cast("long").eqNullSafe(places[id_])
                       & (F.xxhash64(docs.text.cast("string")) == places[key]), "left").select(*names, found)
    at = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            columns = list(batch.columns)
            lines = hash_words(columns[at], LINES).counts
            removed = np.zeros(batch.num_rows, np.int64)
            places = columns.pop().to_pylist()
            if any(places):
                texts = columns[at].to_pylist()
                for i, windows in enumerate(places):
                    if windows:
                        texts[i], _, removed[i] = without_lines(texts[i], windows)
                columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lines, pa.int64()), pa.array(removed)],
                                             schema.names)

    zero = F.lit(0).cast("long")
    schema = docs.select("*", zero.alias(unused(docs, "n_lines")), zero.alias(unused(docs, "n_removed"))).schema
    return joined.mapInArrow(cut, schema)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines cut; documents of which nothing is left go."""
    cut = dedup_lines(docs)
    lines, removed = (F.col(c) for c in cut.columns[-2:])
    return cut.where((removed == 0) | (removed < lines)).select(docs.columns)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The texts of ``documents`` without lines of passages that occurred before."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
