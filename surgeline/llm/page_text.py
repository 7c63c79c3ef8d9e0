"""The main text of web pages from flat text blocks.

A page is cut into blocks of text at its block-level tags. A small decision tree
keeps or drops each block by its number of words and link density, those of the
blocks before and after it, and whether it lies in an article or in an element
that is marked as a menu, notice, advert and the like.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.S)
UNREAD = {"script", "style", "noscript", "template", "iframe", "svg", "math", "head", "title", "textarea", "select",
          "button", "object", "canvas", "audio", "video"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "ruby", "rt", "rp", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ARTICLE = {"article", "main"}
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog"}
#: Words in class, id or role that mark text around the article.
SURROUNDING = set("""ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo promotion nav navbar
 navigation menu breadcrumb breadcrumbs footer comment comments respond reply replies disqus cookie cookies consent gdpr
 notice alert popup modal overlay newsletter subscribe subscription signup login search share sharing social pagination
 pager copyright skip toolbar form""".split())
#: The same, unless the element is also marked as content.
MAYBE_SURROUNDING = set("header masthead sidebar banner related recommended widget widgets links tags meta".split())
CONTENT = set("content article main post entry body text story".split())

#: Made-up labelled blocks: words and link density of the block before, of the
#: block and of the block after; inside an article; inside surroundings; keep.
LABELLED = """
0 0.0   8 0.0  60 0.0  1 0 1
8 0.0  60 0.0  45 0.1  1 0 1
60 0.0  1 0.0  30 0.0  1 0 1
30 0.0  3 0.0   1 0.0  1 0 1
1 0.0   2 0.0   0 0.0  1 0 1
45 0.1 25 0.4  30 0.0  1 0 1
30 0.0  4 1.0  50 0.0  1 0 1
90 0.0 70 0.0  12 0.2  1 0 1
0 0.0  12 0.0  80 0.0  0 0 1
12 0.0 80 0.0  60 0.0  0 0 1
80 0.0 60 0.1  70 0.0  0 0 1
60 0.1 14 0.0  40 0.0  0 0 1
50 0.0  6 0.0  45 0.0  0 0 1
70 0.0 30 0.2   5 0.9  0 0 1
0 0.0   1 0.0   0 0.0  1 0 1
1 1.0   1 0.0   1 1.0  1 0 1
3 1.0  20 0.0   3 1.0  1 0 1
2 1.0   1 1.0   2 1.0  1 0 1
35 0.0 40 0.0   1 0.0  0 0 1
6 0.0  35 0.0   1 0.0  0 0 1
35 0.0  1 0.0  35 0.0  0 0 1
1 0.0  35 0.0   0 0.0  0 0 1
35 0.0 35 0.0   3 1.0  0 0 1
4 1.0  35 0.0  35 0.0  0 0 1
4 1.0   7 0.0  35 0.0  0 0 1
0 0.0  25 0.0   0 0.0  0 0 1
0 0.0   2 0.0  40 0.0  0 0 1
0 0.0   4 0.0  70 0.0  0 0 1
3 1.0   3 0.0  60 0.0  0 0 1
60 0.0  2 0.0  50 0.0  0 0 1
45 0.0  3 0.0  30 0.0  0 0 1
80 0.0  4 0.0  70 0.0  0 0 1
30 0.0  5 0.0  40 0.0  0 0 1
50 0.0  4 0.0   0 0.0  0 0 1
70 0.0  3 0.0  12 0.0  0 0 1
12 0.0  3 0.0  50 0.0  0 0 1
3 0.0  50 0.0   4 0.0  0 0 1
3 0.0   4 0.0   2 0.0  0 0 1
4 0.0   2 0.0   5 0.0  0 0 1
2 0.0   1 0.0   3 0.0  0 0 1
5 0.0   3 0.0   4 0.0  0 0 1
0 0.0   2 0.0   0 0.0  0 0 1
0 0.0   4 0.0   3 0.0  0 0 1
60 0.0  5 0.0   3 1.0  0 0 1
40 0.0  7 0.0   2 1.0  0 0 1
70 0.0 12 0.0   4 1.0  0 0 1
50 0.0 18 0.0   6 0.9  0 0 1
30 0.0 22 0.0   1 1.0  0 0 1
60 0.0  2 0.0   3 1.0  0 0 0
1 1.0   4 0.0   1 1.0  0 0 0
5 1.0   2 0.0   3 0.0  0 0 0
60 0.0  3 1.0   2 1.0  0 0 0
50 0.0  6 1.0  50 0.0  0 0 0
0 0.0   1 1.0   1 1.0  0 1 0
1 1.0   1 1.0   1 1.0  0 1 0
1 1.0   9 0.0   8 0.0  0 1 0
20 0.0 12 0.0   0 0.0  0 1 0
60 0.0 40 0.0  50 0.0  0 1 0
40 0.0 50 0.0  30 0.0  1 1 0
30 0.0  5 0.0  60 0.0  1 1 0
50 0.0  6 1.0   6 1.0  1 1 0
0 0.0   2 1.0   2 1.0  0 0 0
2 1.0   2 1.0   2 1.0  0 0 0
2 1.0   3 0.0   4 1.0  0 0 0
4 1.0  15 0.9  12 0.8  0 0 0
12 0.8  5 0.0   0 0.0  0 0 0
0 0.0   3 0.0   2 1.0  0 0 0
""".split("\n")


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> tuple | int:
    """A decision tree as nested (feature, threshold, below, from) by Gini impurity."""
    if depth == 0 or len(set(y.tolist())) == 1:
        return int(y.mean() >= 0.5)
    best = None
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for cut in (values[1:] + values[:-1]) / 2:
            low = x[:, f] < cut
            impure = sum(len(part) * part.mean() * (1 - part.mean()) for part in (y[low], y[~low]))
            if best is None or impure < best[0] - 1e-12:
                best = impure, f, float(cut), low
    if best is None:
        return int(y.mean() >= 0.5)
    _, f, cut, low = best
    return f, cut, grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


def block_tree() -> tuple | int:
    rows = np.array([[float(v) for v in row.split()] for row in LABELLED if row])
    # The marks come first: of equally good splits, the first is taken.
    return grow_tree(rows[:, [7, 6, 2, 3, 0, 1, 4, 5]], rows[:, 8])


def _keeps(tree: tuple | int, x: tuple) -> bool:
    while not isinstance(tree, int):
        f, cut, below, above = tree
        tree = below if x[f] < cut else above
    return bool(tree)


def _marked(name: str, attributes: str, in_article: bool) -> int:
    """Whether an element is marked as surroundings of the article: 2 if it surely is, 1 if
    it may also be a wrapper of the whole page, such as a form or the class ``has-sidebar``."""
    if name in ASIDE or (name == "header" and not in_article):
        return 1 if name == "form" else 2
    if not attributes or name in ("html", "body", *ARTICLE):
        return 0
    if re.search(r"(?i)(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", attributes):
        return 2
    marks = " ".join(a or b or c for a, b, c in
                     re.findall(r"(?i)(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", attributes))
    words = set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", marks).lower()))
    if not (words & SURROUNDING or (words & MAYBE_SURROUNDING and not words & CONTENT)):
        return 0
    return 2 if set(marks.lower().split()) & (SURROUNDING | MAYBE_SURROUNDING) else 1


def text_blocks(page: str) -> list[tuple[str, int, float, int, int]]:
    """(text, words, link density, in an article, in surroundings) of each block."""
    blocks, parts, linked = [], [], []
    open_tags: list[tuple[str, int, int]] = []  # name, inside an article, inside surroundings
    inside, around, links, at = 0, 0, 0, 0
    last_end = page.rfind(">")  # what follows holds no tags
    article_seen = False

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            n = len(text.split())
            in_links = len(html.unescape(" ".join(linked)).split())
            blocks.append((text, n, min(1.0, in_links / n), inside, int(around > 0)))
        parts.clear()
        linked.clear()

    while at < len(page):
        tag = TAG.search(page, at) if at <= last_end else None
        text = page[at:tag.start() if tag else len(page)]
        if text:
            parts.append(text)
            if links:
                linked.append(text)
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name, ends = tag[2].lower(), bool(tag[1])
        if name in UNREAD and not ends:
            stop = re.compile(rf"</{re.escape(name)}\s*>" + (r"|(?=<body\b)" if name == "head" else ""), re.I).search(page, at)
            at = stop.end() if stop else (at if name == "head" else len(page))
            continue
        if name == "a":
            links = int(not ends)
        if name == "br":
            parts.append(" ")
        marked = name not in EMPTY and not ends and _marked(name, tag[3], bool(inside))
        if name in INLINE and not marked and not any(t[0] == name for t in open_tags[-1:]):
            continue
        if name not in EMPTY or name == "hr":
            close()
        if name in EMPTY:
            continue
        if ends:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == name:
                    del open_tags[i:]
                    break
        elif name != "p" or marked:
            if name in ARTICLE and not article_seen and around == 1:
                around = 0  # the first article is no part of the surroundings that seem to hold it
            article_seen |= name in ARTICLE
            open_tags.append((name, int(inside or name in ARTICLE), max(around, marked)))
        inside, around = open_tags[-1][1:] if open_tags else (0, 0)
    close()
    return blocks


def main_text(page: str | None, tree: tuple | int) -> str:
    """The kept blocks of a page, in order, joined by spaces."""
    blocks = text_blocks(page or "")
    edge = ("", 0, 0.0, 0, 0)
    return " ".join(b[0] for before, b, after in zip([edge, *blocks], blocks, [*blocks[1:], edge])
                    if _keeps(tree, (b[4], b[3], b[1], b[2], before[1], before[2], after[1], after[2])))


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of each row of ``pages`` (page_id, url, html).

    A page that is null, empty or without an article has the empty text.
    """
    tree = block_tree()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), tree) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    pages = pages.select("page_id", "url", "html")
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
