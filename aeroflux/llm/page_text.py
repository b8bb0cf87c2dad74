"""Main text of web pages by removing what a site repeats.

Every page becomes a tree of elements.  A hash of each block's subtree (tags, classes and
text) is counted over the pages of its host; subtrees that recur on a large share of
them, and on ``MANY_PAGES`` at least, are its template and are deleted.  Elements whose tag, role or class
says that they are a menu, header, footer, sidebar, notice, advert, form or
reader comments are deleted as well, because such parts may differ from page to
page.  A page's ``article`` (or ``main``) element is its main content: where there
is one, only its text counts, without the template parts within it.  There, words within a
line, headings and single entries of lists and tables are never template, and only containers
with a name of their own for such parts are deleted for it.

Pages with the same main content count as one page, so an article that a site shows
under many addresses is not taken for template.

Each block element gives one line.  Character references are decoded and white
space within a line becomes one space.  Null and empty pages have an empty text.
A page without a usable URL belongs to the host "".
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflux.llm.batches import bounded, stored

MANY_PAGES = 5
LARGE_SHARE = 0.3
# A quote opens a value only after "=".  What has no end goes on to the end of the page, so nothing is read twice.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)"
                   r"|<[!?][^>]*+(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++)))?")
NAMING = {"class", "id", "role", "hidden"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
             "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot "
             "th thead tr ul".split())
NEVER_TEXT = RAW | set("head nav footer aside form button select input svg canvas object dialog menu".split())
CHROME = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|banner|sponsor(?:ed)?|promo|nav|navbar|"
                    r"navigation|menu|breadcrumbs?|sidebar|footer|header|masthead|cookies?|consent|notice|popup|modal|"
                    r"newsletter|subscribe|comments?|disqus|respond|replies|share|social|related|search|complementary|"
                    r"contentinfo)(?:$|[\s_-])", re.I)
# Names of such parts within the main content, where a word may also belong to the subject.
CHROME_WITHIN = re.compile(r"(?:ads?|adverts?|advertisement|advertising|banner|sponsor(?:ed)?|promo|nav|navbar|navigation|menu|"
                           r"breadcrumbs?|sidebar|footer|cookies?|consent|notice|popup|modal|newsletter|subscribe|comments?|"
                           r"disqus|respond|replies|share|social|related|complementary|contentinfo)"
                           r"(?:[_-](?:area|banner|bar|box|buttons?|container|form|links|list|posts|slot|unit|widget|wrapper))?",
                           re.I)
CONTAINERS = set("aside blockquote details dialog div dl fieldset figure footer form menu nav ol p section table ul".split())
MAIN = {"article", "main"}
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Element:
    """An element of a page; its children are elements and texts."""

    tag: str
    names: str = ""
    children: list = field(default_factory=list)
    key: int = 0


def parse(page: str) -> Element:
    """The tree of a page.  Missing and stray end tags and a cut end are forgiven."""
    root = Element("")
    stack, at = [root], 0
    while True:
        found = TOKEN.search(page, at)
        text = page[at:found.start() if found else len(page)]
        if text:
            stack[-1].children.append(html.unescape(text))
        if not found:
            return root
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
                if stack[i].tag in BLOCKS and tag not in BLOCKS:
                    break  # an inline end tag closes nothing outside its block
            continue
        if tag in BLOCKS:
            _close(stack, CLOSED_BY.get(tag, {"p"}))
        names = " ".join(m[2] or m[3] or m[4] or m[1] for m in ATTRIBUTE.finditer(found[3]) if m[1].lower() in NAMING)
        element = Element(tag, names)
        stack[-1].children.append(element)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not found[3].endswith("/"):
            stack.append(element)


def _close(stack: list[Element], tags: set[str]) -> None:
    """End an open element of ``tags`` that no other block separates from here."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag in tags:
            del stack[i:]
            return
        if stack[i].tag in BLOCKS:
            return


def subtree_keys(root: Element) -> set[int]:
    """Give each element the hash of its subtree; return those of blocks that may give text."""
    pending, order = [(root, False)], []
    while pending:
        here, silent = pending.pop()
        silent = silent or here.tag in NEVER_TEXT
        order.append((here, silent))
        pending += [(c, silent) for c in here.children if isinstance(c, Element)]
    keys = set()
    for here, silent in reversed(order):
        parts = [here.tag, here.names]
        parts += [f"\1{c.key}" if isinstance(c, Element) else " ".join(c.split()) for c in here.children]
        here.key = xxhash.xxh3_64_intdigest("\0".join(parts)) >> 1
        if not silent and here.tag in BLOCKS and any(parts[2:]):
            keys.add(here.key)
    return keys


def main_content(root: Element) -> list[Element]:
    """The outermost main elements that are not in site furniture, or the whole page if it has none."""
    mains = []
    pending = [root]
    while pending:
        here = pending.pop()
        if here.tag in MAIN:
            mains.append(here)
        elif here.tag not in NEVER_TEXT and not _is_chrome(here):
            pending += [c for c in reversed(here.children) if isinstance(c, Element)]
    return mains or [root]


def main_text(root: Element, template: set[int]) -> str:
    """The text of a page without the subtrees in ``template`` and other site furniture."""
    lines: list[str] = []
    for main in main_content(root):
        if main.key not in template:
            _collect(main, lines, template)
    return "\n".join(lines)


def _is_chrome(element: Element) -> bool:
    return bool(element.names) and element.tag not in ("html", "body") and bool(CHROME.search(element.names))


def _goes(element: Element, template: set[int], within_main: bool) -> bool:
    """Whether an element is left out with all that it holds."""
    if element.tag in NEVER_TEXT:
        return True
    if within_main:
        return element.tag in CONTAINERS and (
            element.key in template or element.tag != "p" and any(map(CHROME_WITHIN.fullmatch, element.names.split())))
    return element.key in template or element.tag == "header" or _is_chrome(element)


def _collect(top: Element, lines: list[str], template: set[int]) -> None:
    """Add the lines below ``top``, in page order and without recursion."""
    line: list[str] = []

    def finish() -> None:
        text = " ".join("".join(line).split())
        if text:
            lines.append(text)
        line.clear()

    pending: list = [top]
    while pending:
        item = pending.pop()
        if item is None:
            finish()
        elif isinstance(item, str):
            line.append(item)
        elif item.tag == "br":
            line.append(" ")
        elif item is top or not _goes(item, template, top.tag in MAIN):
            if item.tag in BLOCKS:
                finish()
                pending.append(None)
            pending += reversed(item.children)
    finish()


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The subtrees of each page, with its host and a hash of its main content; a null
    subtree stands for the page itself."""
    for batch in bounded(batches, "html"):
        hosts, subtrees, contents = [], [], []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            root = parse(page or "")
            keys = [None, *subtree_keys(root)]
            content = xxhash.xxh3_64_intdigest(" ".join(str(m.key) for m in main_content(root))) >> 1
            hosts += [host] * len(keys)
            subtrees += keys
            contents += [content] * len(keys)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(subtrees, pa.int64()), pa.array(contents, pa.int64())],
            ["host", "subtree", "content"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "html"):
        texts = []
        for page, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist()):
            root = parse(page or "")
            known = set(template or ())
            if known:
                subtree_keys(root)
            texts.append(main_text(root, known))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array(np.array([len(t) for t in texts], np.int64))], ["page_id", "url", "text", "n_chars"])


def page_texts(pages: DataFrame, many: int = MANY_PAGES, share: float = LARGE_SHARE) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for each page.

    A subtree is template if at least ``many`` pages and a ``share`` of its host's have it.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col("url").cast("string"), r"^[a-zA-Z]+://([^/?#:]+)", 1), F.lit("")))
    hosted = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host.alias("host"))
    found = hosted.select("host", "html").mapInArrow(_subtrees, "host string, subtree long, content long")
    counts = stored(found.groupBy("host", "subtree").agg(F.count_distinct("content").alias("pages"))
                    .where(F.col("pages") >= many), "subtrees")
    hosts = counts.where("subtree is null").select("host", F.col("pages").alias("all_pages"))
    recurring = counts.where("subtree is not null").join(hosts, "host").where(
        F.col("pages") >= share * F.col("all_pages"))
    # Stored, so that the join deals the pages anew and can split a host that has very many.
    templates = stored(recurring.groupBy("host").agg(F.collect_list("subtree").alias("template")), "templates")
    schema = hosted.select("page_id", "url", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return hosted.join(templates, "host", "left").mapInArrow(_extract, schema)


def extracted_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each of ``pages``."""
    return page_texts(spark.read.parquet(f"{root}/pages.parquet"))
