"""Fingerprints against exact similarities, and the comparison with edited and next texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from aeroflux.llm.fingerprints import edited_likeness, fingerprint_documents, likeness, signatures


def jaccard(a: str, b: str) -> float:
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0


def test_agreement_is_the_weighted_jaccard_similarity(spark):
    rng, rows, exact = random.Random(3), [], []
    for key in range(300):
        own, other = 0, 0
        for term in range(12):
            a, b = rng.choice((0, 1, 2, 9)), rng.choice((0, 1, 3, 9))
            rows.append((key, key * 100 + term, a, b))
            own, other = own + min(a, b), other + max(a, b)
        exact.append(own / other)
    weighted = spark.createDataFrame(rows, "key int, term long, a long, b long")
    signed = signatures(weighted, ["key"], ["a", "b"]).withColumn("like", likeness(F.col("a"), F.col("b")))
    found = {r["key"]: r["like"] for r in signed.collect()}
    errors = [found[k] - e for k, e in enumerate(exact)]
    assert abs(sum(errors) / 300) < 0.015
    assert sum(e * e for e in errors) / 300 < 0.07 ** 2


def test_terms_without_weight_take_no_part(spark):
    rows = [(1, 5, 2, 0), (1, 6, None, 3), (2, 5, 2, 3), (2, 7, 0, 0)]
    weighted = spark.createDataFrame(rows, "key int, term long, a long, b long")
    found = {r["key"]: r for r in signatures(weighted, ["key"], ["a", "b"]).collect()}
    assert found[1]["a"] == found[2]["a"] and found[1]["b"] != found[2]["b"]
    none = signatures(weighted.filter("term = 7"), ["key"], ["a", "b"]).first()
    assert none["a"] is None and none["b"] is None


def test_each_text_is_compared_with_its_edit_and_the_next(spark, tmp_path):
    rng = random.Random(8)
    words = [f"w{i}é" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(60)]
    texts += [None, "", " \n", "one", texts[0], texts[0], "long " * 90_000 + "end"]
    docs = {i * i: t or "" for i, t in enumerate(texts)}
    rows = [(i * i, t, 1) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, n_chars int"  # n_chars clashes with a result
    spark.createDataFrame(rows + rows[:3], schema).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in edited_likeness(spark, str(tmp_path)).collect()}
    assert sorted(found) == sorted(docs)
    order = sorted(docs)
    for at, i in enumerate(order):
        text, after, r = docs[i], docs[order[(at + 1) % len(order)]], found[i]
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert r["n_chars"] == len(text)
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(r["near_edited"] - jaccard(text, edited)) < 0.3
        assert abs(r["near_next"] - jaccard(text, after)) < 0.3
        assert (r["near_edited"] == 1) >= (Counter(text.split()) == Counter(edited.split()))
    prints = {docs[i]: r["fingerprint"] for i, r in found.items()}
    assert all(prints[docs[i]] == r["fingerprint"] for i, r in found.items())
    assert prints[""] == prints[" \n"] == "" and len(prints["one"]) == 512


def test_odd_ids_and_an_empty_table(spark):
    rows = [(None, "no id"), (1, "no id"), (1, "no id"), (1, "other text"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = fingerprint_documents(docs).collect()
    assert sorted(str(r["doc_id"]) for r in found) == ["1", "1", "2", "None"]
    same = next(r for r in found if r["doc_id"] is None)["signature"]
    assert sum(r["signature"] == same for r in found) == 2
    assert fingerprint_documents(docs.limit(0)).collect() == []
