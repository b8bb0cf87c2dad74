"""Alignment of two tokenizers against whole-text encoding and pairwise overlaps."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from aeroflux.llm import token_alignment
from aeroflux.llm.token_alignment import Tokens, align_documents, alignment_digests, fragment, whole

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_FILE, PIECE_FILE = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
# Made up to hold unusual white space, control characters, marks and text that looks like special tokens.
ODD = ["", " ", "  ", "a", " a", "a ", "a  b", "a \n b\n\n c \t d", "x  y  z　 w", "“q” – r… s", "<|endoftext|> a",
       "<s> </s> <unk> <0x41>", "▁x y", "tab\t", "é𝄞 ß\x00 \x1c \x7f z", "日本 語。 文 字", "привет мир", "  lead", "I'm  we'll", "\r\n a\r\n",
       "a  b   c", "١٢ ३ 4 5.6", "\u0085 x \u0085", "a  b"]


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(BYTE_FILE)
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)


def byte_chars() -> dict[str, int]:
    kept = [b for b in range(256) if chr(b).isprintable() and b not in (32, 0xAD)]
    rest = [b for b in range(256) if b not in kept]
    return {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(rest)}


def brute_force(tokenizers, text: str | None):
    """Both token lists as (id, first byte, end), from encoding the whole text; None if it has no tokens."""
    if not text:
        return None
    a, b = tokenizers
    chars, data = byte_chars(), (" " + text).encode()
    of_a = [(i, bytes(chars[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    of_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
            for i in b.encode(text)]
    if not data == b"".join(t for _, t in of_a) == b"".join(t for _, t in of_b):
        return None
    sides = []
    for side in (of_a, of_b):
        at, placed = 0, []
        for i, token in side:
            placed.append((i, at, at + len(token)))
            at += len(token)
        sides.append(placed)
    return sides


def expected(sides):
    if sides is None:
        return (0, 0, 0, ""), Counter()
    a, b = sides
    links = Counter((i, j) for i, s, e in a for j, t, f in b if s < f and t < e)
    groups, start = [], 0
    for end in sorted({e for *_, e in a} & {e for *_, e in b}):
        own = [",".join(str(i) for i, s, e in side if start < e <= end) for side in (a, b)]
        groups.append("|".join(own))
        start = end
    return (len(a), len(b), len(groups), ";".join(groups)), links


def random_texts(count: int) -> list[str]:
    rng = random.Random(11)
    pieces = ["the", "Zorvex", " ", "  ", "\n", "é", "123", "...", "“", "”", " ", "x", "\t", "'s", "▁", "語", "mirandol", " ", " "]
    return ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(count)]


def test_rows_equal_whole_text_encoding(spark, tokenizers, monkeypatch):
    texts = [None, *ODD, *random_texts(400)]
    rows = [(i, t, 5) for i, t in enumerate(texts)] + [(3, ODD[2], 5), (None, "no id", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int")  # n_a clashes with a result
    found = align_documents(docs, BYTE_FILE, PIECE_FILE).collect()
    assert len(found) == len(rows)
    for r in found:
        text = "no id" if r["doc_id"] is None else texts[r["doc_id"]]
        counts, links = expected(brute_force(tokenizers, text))
        assert tuple(r)[1:5] == counts, repr(text)
        assert {(k["pair"] >> 32, k["pair"] & 0xFFFFFFFF): k["times"] for k in r["links"]} == links, repr(text)


def test_long_documents_are_joined_from_ranges(spark, monkeypatch):
    words = random_texts(3000)
    texts = [" ".join(words), "nospaces" * 30_000, "word " * 50_000, "▁ " + "word " * 20_000]
    rows = [*enumerate(texts), (2, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def result():
        return sorted(map(str, align_documents(docs, BYTE_FILE, PIECE_FILE).collect()))

    in_ranges = result()
    assert len(in_ranges) == len(rows)
    monkeypatch.setattr(token_alignment, "RANGE_BYTES", 1 << 30)
    assert result() == in_ranges


def test_fragments_join_in_any_order():
    rng = np.random.default_rng(2)
    for _ in range(200):
        size = int(rng.integers(1, 60))
        ends = [np.unique(np.r_[rng.integers(1, size + 1, int(rng.integers(1, 40))), size]) for _ in "ab"]
        tokens = Tokens(rng.integers(0, 9, len(ends[0])), ends[0], rng.integers(0, 9, len(ends[1])), ends[1])
        bounds = np.unique(np.r_[0, rng.integers(0, size + 1, 6), size])
        parts = [fragment(tokens.part(lo, hi)) for lo, hi in zip(bounds, bounds[1:])]
        left = reduce(lambda x, y: x + y, parts)
        while len(parts) > 1:
            i = int(rng.integers(0, len(parts) - 1))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        assert str(whole(left)) == str(whole(parts[0])) == str(whole(fragment(tokens)))


def test_job_counts_links_over_all_documents(spark, tokenizers, tmp_path, monkeypatch):
    texts = [*ODD, *random_texts(80), None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    results = [expected(brute_force(tokenizers, t)) for t in texts]
    held = Counter(pair for _, links in results for pair in links)
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    for limit in (token_alignment.BROADCAST_PAIRS, 0):
        monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", limit)
        found = {r["doc_id"]: r for r in alignment_digests(spark, str(tmp_path)).collect()}
        assert len(found) == len(texts)
        for i, ((n_a, n_b, n_groups, groups), links) in enumerate(results):
            best = sum(t for p, t in links.items() if held[p] == most[p[0]])
            assert tuple(found[i]) == (
                i, n_a, n_b, n_groups, sum(links.values()), best, sum(t * held[p] for p, t in links.items()),
                hashlib.sha256(groups.encode()).hexdigest() if n_a else "")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_documents(docs, BYTE_FILE, PIECE_FILE).collect() == []
