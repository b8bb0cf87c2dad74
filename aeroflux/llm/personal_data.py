"""Personal data: strict patterns, and contextual patterns learned from what they find.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  They miss identifiers in unusual notation, such as a phone number
without its country sign.  So their finds are the seeds of a bootstrap:

1. The words around each seed are lexical patterns, and every other number or
   address-like string (a *mention*) stands in such words as well.
2. Patterns and the distinct identifiers and mentions seen in them make a graph.
   A pattern is trusted as far as what it surrounds is known to be of one kind; a
   mention is believed as far as the patterns around it are trusted.  Both are
   scored in turn, for a few rounds.
3. Mentions that are believed, and that could be of that kind by their digits,
   are personal data too.  So are mentions of a seed in another notation.

A pattern counts once it surrounds ``SUPPORT`` different seeds or believed mentions,
so copies of one text teach nothing, and what one round finds leads the next to new
patterns.
Spans are in code points, with an exclusive end.  Null and empty texts have none.
Repeated documents are judged one by one.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroflux.llm.batches import bounded, stored

KINDS = ["email", "ip", "card", "phone"]
ROUNDS = 3
SUPPORT = 3
BELIEVED = 0.8

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match begins where a number does, so long numbers are read once.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
NUMBER = re.compile(r"\(?[0-9][0-9().\x20/-]*[0-9]")
AT_SIGN = re.compile(r"@")
SPELLED_AT = re.compile(r" ?(?:\(at\)|\[at\]|@) ?")
SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?: ?(?:\(dot\)|\[dot\]|\.) ?[A-Za-z0-9-]+)+")
WORDS_AROUND = re.compile(r"\w+|[^\w\s]")
CONTEXT = 40


def luhn(digits: str) -> bool:
    """Does the check digit of a card number fit?"""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(DIGIT.findall(text))


def emails(text: str, sign: re.Pattern = AT_SIGN, domain: re.Pattern = DOMAIN) -> Iterator[tuple[int, int]]:
    """Leftmost addresses.  Only the text around an at sign is looked at."""
    passed, at = 0, sign.search(text)
    while at:
        start = at.start()
        while start > passed and text[start - 1] in LOCAL:
            start -= 1
        found = domain.match(text, at.end()) if start < at.start() else None
        if found:
            passed = found.end()
            yield start, passed
        at = sign.search(text, found.end() if found else at.end())


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Number of the kind, start and end of what the strict patterns find."""
    found = [(0, *span) for span in emails(text)]
    if not DIGIT.search(text):
        return found
    found += [(1, *m.span()) for m in IP.finditer(text) if all(_octet(p) for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = digits_of(m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return found


def value_of(kind: int, text: str) -> str:
    """What all notations of an identifier have in common."""
    if kind:
        return digits_of(text)
    return re.sub(r"[(\[]at[)\]]", "@", re.sub(r"[(\[]dot[)\]]", ".", text.lower())).replace(" ", "")


def _octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def mentions(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Strings outside ``known`` that could be an identifier, with the kind they could be."""
    # Spans of different kinds may overlap, so each start goes with the furthest end up to it.
    taken = sorted((s, e) for _, s, e in known)
    starts, ends = [s for s, _ in taken], list(accumulate((e for _, e in taken), max))

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return not before or ends[before - 1] <= start

    if "@" in text or "at)" in text or "at]" in text:
        yield from ((0, *span) for span in emails(text, SPELLED_AT, SPELLED_DOMAIN) if free(*span))
    for m in NUMBER.finditer(text) if DIGIT.search(text) else ():
        pieces = [m.span()]
        if len(digits_of(m[0])) > 19:
            pieces = [(m.start() + p.start(), m.start() + p.end()) for p in re.finditer(r"[^ ]+", m[0])]
        for start, end in pieces:
            digits = digits_of(text[start:end])
            if len(digits) >= 7 and free(start, end):
                if 13 <= len(digits) <= 19 and luhn(digits):
                    yield 2, start, end
                elif len(digits) <= 12:
                    yield 3, start, end


def contexts(text: str, start: int, end: int) -> list[str]:
    """The lexical patterns around a span: the two words before it, the two after it,
    and one on each side."""
    before = [w.lower() for w in WORDS_AROUND.findall(text[max(0, start - CONTEXT):start])][-2:]
    after = [w.lower() for w in WORDS_AROUND.findall(text[end:end + CONTEXT])][:2]
    found = []
    if len(before) == 2:
        found.append(" ".join(before) + " _")
    if len(after) == 2:
        found.append("_ " + " ".join(after))
    if before and after:
        found.append(f"{before[-1]} _ {after[0]}")
    return found


SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
MENTION = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("seed", pa.bool_()),
                     ("value", pa.string()), ("patterns", pa.list_(pa.string()))])
FOUND = ("doc_key long, doc_id long, base array<struct<kind:int,start:int,end:int>>, mentions array<struct<kind:int,"
         "start:int,end:int,seed:boolean,value:string,patterns:array<string>>>")


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text"):
        base, seen = [], []
        for text in batch.column("text").to_pylist():
            spans = strict_spans(text or "")
            base.append([{"kind": k, "start": s, "end": e} for k, s, e in spans])
            others = [(*m, False) for m in mentions(text or "", spans)]
            seen.append([{"kind": k, "start": s, "end": e, "seed": seed, "patterns": contexts(text, s, e),
                          "value": value_of(k, text[s:e])}
                         for k, s, e, seed in [*((*s, True) for s in spans), *others]])
        first = (uuid.uuid4().int >> 65) & ~0xFFFFFFFF
        yield pa.RecordBatch.from_arrays(
            [pa.array(first + np.arange(batch.num_rows)), batch.column("doc_id"), pa.array(base, pa.list_(SPAN)),
             pa.array(seen, pa.list_(MENTION))], ["doc_key", "doc_id", "base", "mentions"])


def believed(seen: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``kind`` and ``value`` of the seeds and of mentions that the graph of patterns supports."""
    seeds = stored(seen.where("seed").select("kind", "value").distinct().withColumn("belief", F.lit(1.0)), "seeds")
    graph = stored(seen.select("kind", "value", F.explode("patterns").alias("pattern")).distinct(), "graph")
    # How many different strings, of whatever kind, each pattern surrounds.  With fewer than SUPPORT it never counts.
    sizes = graph.groupBy("pattern").agg(F.count("*").alias("strings")).where(F.col("strings") >= SUPPORT)
    graph = stored(graph.join(sizes, "pattern"), "graph")
    beliefs = seeds
    for _ in range(rounds):
        trust = (graph.join(beliefs, ["kind", "value"]).groupBy("pattern", "kind")
                 .agg((F.sum("belief") / (F.first("strings") + 1)).alias("trust"),
                      F.count_if(F.col("belief") >= BELIEVED).alias("known"))
                 .withColumn("known", F.sum("known").over(Window.partitionBy("pattern")))
                 .where(F.col("known") >= SUPPORT))
        found = graph.join(trust, ["pattern", "kind"]).groupBy("kind", "value").agg(
            (1 - F.exp(F.sum(F.log1p(-F.col("trust"))))).alias("belief"))
        beliefs = stored(seeds.union(found.join(seeds, ["kind", "value"], "left_anti")), "beliefs")
    return beliefs.where(F.col("belief") >= BELIEVED).select("kind", "value")


def personal_data(docs: DataFrame) -> DataFrame:
    """For each document the ``base`` spans of the strict patterns and ``spans`` with
    those that the bootstrap adds, both ordered by kind and start."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = stored(texts.mapInArrow(_find, FOUND), "identifiers")
    seen = found.select("doc_key", F.inline("mentions"))
    added = (seen.where("not seed").join(believed(seen), ["kind", "value"]).groupBy("doc_key")
             .agg(F.collect_list(F.struct("kind", "start", "end")).alias("added")))
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    return found.join(added, "doc_key", "left").select(
        "doc_id", F.array_sort("base").alias("base"),
        F.array_sort(F.concat("base", F.coalesce("added", none))).alias("spans"))


def _written(spans: str) -> F.Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each of ``documents`` holds personal data."""
    found = personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_written("base"), 256).alias("base_sha256"),
                        _written("spans").alias("spans"))
