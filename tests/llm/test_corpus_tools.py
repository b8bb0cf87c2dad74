"""The corpus tools against brute force, on small made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aeroflux.llm import (
    decontaminate, lines, near_copies, nearest_vectors, page_text, personal_data, piece_tokens, quality, repeats,
    token_files,
)

WORDS = "ash birch cedar dune elm fern gale heath iris jade kelp lark moss nettle oak pine quartz reed".split()
SCHEMA = "doc_id long, text string, _id string"


def _text(rnd, n):
    return " ".join(rnd.choice(WORDS) + rnd.choice(["", "", ",", "s"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages, and odd texts."""
    rnd = random.Random(5)
    shared = _text(rnd, 60)
    texts = [_text(rnd, rnd.randint(1, 150)) for _ in range(30)]
    for text in list(texts[:12]):
        words = text.split()
        words[len(words) // 2] = "Changed"
        texts += [text, " ".join(words), f"{_text(rnd, 9)} {shared} {_text(rnd, 9)}"]
    texts += [None, "", " ", "\n\n", "one", "Two words", "x" * 3000, "ash " * 400, "  a  b▁c\té😀 "]
    return [*((i, t, "x") for i, t in enumerate(texts)), (3, texts[3], "x"), (None, texts[4], "x"), (7, "other", "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _bag(rows):
    return Counter(map(tuple, rows))


def test_near_copies_match_all_pairs(docs, rows):
    sets = []
    for _, text, _ in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
            group = [group[i] if g == group[j] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = _bag((r[0], len(s), least[g], r[0] == least[g]) for r, s, g in zip(rows, sets, group))
    got = near_copies.near_copies(docs).select("doc_id", "n_shingles", "component_id", "kept")
    assert _bag(got.collect()) == want
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_blocks_find_the_links_of_one_group():
    sets = [np.arange(k, k + 100, dtype=np.uint64) for k in (0, 2, 4, 300, 303, 900)]
    bounds = np.arange(7) * 100
    whole = near_copies.linked(np.concatenate(sets), bounds, np.zeros(6, int), 85)
    across = near_copies.linked(np.concatenate(sets), bounds, np.array([0, 1, 0, 1, 0, 1]), 85)
    assert {frozenset(p) for p in whole} == {frozenset(p) for p in ((0, 1), (0, 2), (3, 4))}
    assert {frozenset(p) for p in across} == {frozenset(p) for p in ((0, 1), (1, 2), (3, 4))}


def test_repeats_match_all_windows(docs, rows):
    split = [(r[1] or "").encode().split() for r in rows]
    seen = Counter(tuple(w[k:k + 35]) for w in split for k in range(len(w) - 34))
    want = []
    for r, words in zip(rows, split):
        gone = {k + i for k in range(len(words) - 34) if seen[tuple(words[k:k + 35])] > 1 for i in range(35)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        want.append((r[0], len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    got = repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")
    assert _bag(got.collect()) == _bag(want)


def test_lines_keep_the_first_occurrence(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\n\nc\nd\ny", "a\nb", None, "", "a\nb\nc"]
    cut = lines.dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.text for r in cut.orderBy("doc_id").collect()] == ["a\nb\nc\nd", "x\n\ny", "a\nb", None, "", ""]
    left = lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("limit", [decontaminate.AUTOMATON_WORDS, 10])  # one automaton, and one for each item
def test_contamination_matches_all_windows(spark, docs, rows, limit):
    items = [(1, rows[40][1]), (2, "Two WORDS"), (3, None), (4, rows[0][1]), (4, rows[1][1]), (None, rows[2][1])]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall((t or "").lower())
    windows = {}
    for item, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[k:k + 10]), set()).add(item)
    want = []
    for r in rows:
        words, hit, found = split(r[1]), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(words[k:k + size])]
        want.append((r[0], len(words), len(hit), tuple(sorted(str(i) for i in found if i is not None))))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination(spark, docs, table, limit=limit).collect()
    assert _bag((*r[:3], tuple(r[3])) for r in got) == _bag(want)
    clean = decontaminate.remove_contamination(spark, docs, table, coverage=1.0, limit=limit)
    assert decontaminate.contamination(spark, clean, table).agg(F.max("n_hit")).first()[0] == 0


def test_piece_tokens_match_the_library(docs, rows):
    model = piece_tokens.model_path()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = piece_tokens.encode_documents(docs, model).select("doc_id", "ids").collect()
    assert _bag((i, tuple(ids)) for i, ids in got) == _bag((r[0], tuple(library.encode(r[1] or ""))) for r in rows)
    rnd, codec = random.Random(1), piece_tokens.codec(model)
    parts = ["a", "the", " ", "  ", "\n", "é", "1", "中", "😀", "er", "ing", "▁", "<s>"]
    for _ in range(500):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 40)))
        ids = codec.encode(text).tolist()
        assert ids == library.encode(text) and codec.decode(ids) == library.decode(ids)


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    token_files.write_token_files(docs.where("doc_id <> 3 and doc_id <> 7"), str(tmp_path / "ids"), file)
    want, start = [], 0
    for i, text, _ in sorted(r for r in rows if r[0] not in (None, 3, 7)):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    got = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [tuple(r) for r in got] == want


@pytest.mark.parametrize("n", [0, 1, 61, 1024, 5000])
def test_packing_any_ids(n):
    random_ = np.random.default_rng(n)
    ids = random_.integers(0, 1 << 60, n, dtype=np.uint64) >> random_.integers(0, 60, n).astype(np.uint64)
    assert (token_files.unpack(*token_files.pack(ids), n) == ids).all()


def test_nearest_vectors_match_brute_force(spark):
    vectors = np.random.default_rng(2).standard_normal((400, 16)).astype(np.float32)
    vectors[50:90] = vectors[50]
    table = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (20, table[20][1])]
    got = nearest_vectors.nearest_vectors(
        spark.createDataFrame(table + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 5)
    found = {(r.query_id, r["rank"]): r.vec_id for r in got.collect()}
    want = {}
    for q in range(0, 400, 20):
        scores = nearest_vectors.inner(vectors, vectors[q])
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        want |= {(q, k + 1): i for k, i in enumerate(order)}
    assert found.keys() == want.keys()
    assert sum(found[k] == want[k] for k in want) >= 0.95 * len(want)


def test_page_text_drops_template_and_furniture(spark):
    page = ("<body><header>Site</header><div class=x>Seen everywhere</div><nav>Menu</nav><p>Story {} &amp;\n more"
            "<p>End<script>var a='</p>'</script><div id='comments'>Nice</div><footer>Foot</footer>")
    article = "<nav>Menu</nav><article><h1>T</h1><p>Same <b>bo</b>ld<br>text</p><aside>Ad</aside></article><p>Out"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(6)]
    rows += [(6, "http://a.example/6", article), (7, None, None), (8, "b", "")]
    got = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in got.collect()}
    assert texts[2] == "Story 2 & more"  # "End" recurs on every page of the site, as its template does
    assert texts[6] == "T\nSame bold text" and texts[7] == texts[8] == ""


def test_page_text_keeps_what_few_pages_of_a_large_site_share(spark):
    page = "<body><div class=x>Seen everywhere</div><p>Story {}</p>{}"
    rows = [(i, f"http://a.example/{i}", page.format(i, "<h2>Introduction</h2>" if i < 6 else "")) for i in range(40)]
    got = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in got.collect()}
    assert texts[2] == "Story 2\nIntroduction" and texts[20] == "Story 20"


def test_page_text_drops_template_within_articles(spark):
    page = "<article><h1>Story {}</h1><div class=box>Get the app</div><p>Told {}</p>{}</article>"
    rows = [(i, f"http://a.example/{i}", page.format(i, i, "<p>To be continued" if i < 6 else "")) for i in range(30)]
    rows += [(i, f"http://a.example/0?from={i}", rows[0][2]) for i in range(30, 60)]
    got = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in got.collect()}
    assert texts[20] == "Story 20\nTold 20"
    assert texts[0] == texts[50] == "Story 0\nTold 0\nTo be continued"  # one story under many addresses


def test_contexts_find_unseen_identifiers(spark):
    # Phone numbers made up for the test.
    seeds = [(i, f"please call me at +1 (555) 010-{i:04d} after lunch today") for i in range(30)]
    odd = [(100, "please call me at (555) 010-7777 after lunch today"), (101, "order number 5550107778 shipped"),
           (102, None), (103, "")]
    got = personal_data.personal_data(spark.createDataFrame(seeds + odd, "doc_id long, text string"))
    spans = {r.doc_id: r.spans for r in got.collect()}
    assert [tuple(s) for s in spans[100]] == [(3, 18, 32)]
    assert not spans[101] and not spans[102] and len(spans[5]) == 1


def test_quality_on_held_out_documents(spark):
    rnd = random.Random(4)
    texts = [(i, _text(rnd, 40) if i % 2 else _text(rnd, 40).upper().replace(" ", "!! ")) for i in range(300)]
    docs = spark.createDataFrame([*texts, (300, None), (301, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(1, 0), (5, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_documents(docs, quality.train(docs, labels)).collect()}
    held = [r.doc_id for r in docs.where(quality.held_out(F.col("doc_id"))).collect() if r.doc_id < 300]
    assert len(held) > 30 and all((scores[i] >= quality.ACCEPTED) == bool(i % 2) for i in held)
    assert 0 <= scores[300] == scores[301] <= 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [near_copies.near_copies(none), repeats.remove_repeats(none), lines.dedup_lines(none),
               decontaminate.contamination(spark, none, items), personal_data.personal_data(none),
               quality.drop_low_quality(none, labels), piece_tokens.digest_documents(none, piece_tokens.model_path())]
    assert [r.count() for r in results] == [0] * len(results)
