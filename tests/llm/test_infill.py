"""Fill-in-the-middle texts against plain slicing, and their exact restoration."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from aeroflux.llm.infill import SkipList, infill_digests, infill_documents, restored_text, unit_widths


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id: int, text: str) -> tuple:
    h = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(h[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_every_rank_is_found_whatever_the_widths():
    rng = random.Random(5)
    for size in (0, 1, 31, 32, 33, 1024, 1025, 40_000):
        widths = np.array([rng.choice((1, 1, 2, 70)) for _ in range(size)], np.int64)
        before = np.r_[0, np.cumsum(widths)]
        units = SkipList(widths)
        for rank in {0, size, size // 2, *(rng.randint(0, size) for _ in range(50))}:
            assert units.offset(rank) == before[rank]


def test_units_cover_the_text():
    for text in ("", "one", "  one two\nthree  ", "é ü 𝄞𝄞 x"):
        for unit in (None, r"\S+", r"\w"):
            widths = unit_widths(text, unit)
            assert widths.sum() == (len(text) if unit is None or re.search(unit, text) else 0)


def test_texts_are_cut_and_restored_exactly(spark):
    odd = [None, "", "a", "<S", "<<S>", "has <M> inside", "<", "line\nends\r\n", "é𝄞\x00ß" * 9, " ", "<P<S<M" * 5]
    texts = odd + [("word%d " % i) * i for i in range(60)] + ["long text " * 60_000]
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    rows += [rows[20], (None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long")  # n clashes with a result
    found = infill_documents(docs).withColumn("restored", restored_text()).collect()
    assert len(found) == len(rows)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    texts_of = {i: t or "" for i, t, _ in rows}
    for r in found:
        assert r["restored"] == texts_of[r["doc_id"]]
        if r["doc_id"] is not None:
            assert tuple(r)[1:6] == expected(r["doc_id"], texts_of[r["doc_id"]])


def test_units_of_a_pattern_are_never_cut_apart(spark):
    text = "alpha beta gamma delta"
    docs = spark.createDataFrame([(i, text) for i in range(40)], "doc_id long, text string")
    for r in infill_documents(docs, unit=r"\s*\S+").collect():
        assert r["n"] == 4
        if r["form"] != "plain":
            assert r["prefix_chars"] in (0, 5, 10, 16, 22)


def test_job_returns_digests_of_whole_texts(spark, tmp_path):
    docs = [(3, "some words to cut"), (8, None), (9, "x")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in infill_digests(spark, str(tmp_path)).collect()}
    for i, text in docs:
        *cut, output = expected(i, text or "")
        assert tuple(found[i]) == (i, *cut, sha(output), sha(text or ""))


def test_empty_table(spark):
    assert infill_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
