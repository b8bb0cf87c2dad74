"""Texts that are long, oddly written or hold control characters, on the corpus tools that read them closely."""

from __future__ import annotations

import os
import random
import re
import time

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from aeroflux.llm import lines, page_text, personal_data, token_files

SITE = "<body><header>Site</header><article><h1>Valve {}</h1>{}</article></body>"


def page_texts(spark, pages: list[str]) -> list[str]:
    rows = [(i, f"http://a.example/{i}", page) for i, page in enumerate(pages)]
    found = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found)]


def test_recurring_words_headings_and_entries_stay_in_articles(spark):
    half = "<h2>Steps</h2><p>Do <em>not</em> open valve {}.</p><table><tr><td>10</td><td>{}</td></tr></table>"
    box = "<div class=offer>Get the app</div>"
    pages = [SITE.format(i, (half.format(i, i) if i % 2 else f"<p>Open {i}.</p>") + box) for i in range(12)]
    texts = page_texts(spark, pages)
    assert texts[3] == "Valve 3\nSteps\nDo not open valve 3.\n10\n3"
    assert texts[4] == "Valve 4\nOpen 4."


@pytest.mark.parametrize("body,text", [
    ('<h2 id="related-work">Related work</h2>', "Related work"),
    ('<h2 class="section-header">Part</h2>', "Part"),
    ('<div class="article-header">By A. B.</div>', "By A. B."),
    ('<p id="search">The search went on.</p>', "The search went on."),
    ('<div data-role="menu">Soup</div>', "Soup"),
    ('<p>See <a href="/item?id=share-1">item</a>.</p>', "See item."),
    ('<p><a href=x">link</a> follows</p>', "link follows"),
    ('<p title="a > b">kept</p>', "kept"),
    ('<div class="box comments">Nice!</div><div id=related-posts>More</div><p>End', "End"),
    ("<p>End</p><a <a <a", "End"),
])
def test_names_and_quotes_within_articles(body, text):
    root = page_text.parse(f"<article>{body}</article>")
    assert page_text.main_text(root, set()) == text


def test_long_runs_are_read_once():
    size, start = 1_000_000, time.monotonic()
    for text in ("@" + "a" * size, "a" * size, "1" * size, "1." * (size // 2), "a@" * (size // 2), "+1 " * (size // 3)):
        list(personal_data.mentions(text, personal_data.strict_spans(text)))
    for page in ("<a " * (size // 3), "<!" * (size // 2), '<a b="' * (size // 6), "<p" + " x=" * (size // 3)):
        page_text.parse(page)
    assert time.monotonic() - start < 60


def test_strict_spans_follow_their_patterns(spark):
    """Numbers and addresses are made up for the test."""
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def fits(kind: int, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        if kind == 1:
            return all(int(p) <= 255 for p in found.split("."))
        if kind == 2:
            total = sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits)))
            return 13 <= len(digits) <= 19 and total % 10 == 0
        return kind == 0 or 9 <= len(digits) <= 15

    rng = random.Random(6)
    parts = ["4111 1111 1111 1111", "10.0.0.1", "256.1.1.1.9", "+1 (555) 010-0007", "a.b+c@d-e.org", "@", ".", " ", "-", "7", "x", "é", "+"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(800)] + [None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["base"]] for r in personal_data.personal_data(docs).collect()}
    for i, text in enumerate(texts):
        assert found[i] == [(k, *m.span()) for k, p in enumerate(patterns)
                            for m in re.finditer(p, text or "") if fits(k, m[0])], text


def test_lines_keep_their_ends():
    text = "a\r\nb\r\n\r\nc\rd\ne\nf\r\ng"
    assert lines.without_lines(text, [1]) == ("a\r\n\r\ne\nf\r\ng", 7, 3)
    assert lines.without_lines(text, [4]) == ("a\r\nb\r\n\r\nc\rd", 7, 3)
    assert lines.without_lines("a\r\nb\r\nc\r\n", [0]) == ("", 3, 3)


def test_token_ids_of_control_characters():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encoder, rng = Tokenizer.from_file(file), token_files.WordEncoder(file), random.Random(2)
    parts = ["ing", "The", "\x1c", "\x1d", "\x1f", "\x00", "|>", "<|", "...", " ", "\n", "é", " ", "7", "'s"]
    texts = ["ing\x1c|>", *("".join(rng.choices(parts, k=rng.randint(0, 15))) for _ in range(3000))]
    ids, counts = encoder.encode(pa.array(texts))
    at = 0
    for text, n in zip(texts, counts):
        assert ids[at:at + n].tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
        at += n
