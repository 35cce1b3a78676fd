"""Main text of web pages from flat blocks and a small decision tree.

A page is read as a row of text blocks.  Each block is described by its words,
the share of them inside links, the same of its neighbours, and whether page
structure or naming marks its place as main or side matter.  A tree grown on
the labelled blocks below decides which blocks belong to the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("place", "words", "links", "words_before", "links_before", "words_after", "links_after")

#: Blocks of ordinary pages: the features above (place: 1 main, 0 unmarked, -1 side;
#: links: share of linked words) and whether the block is article text.
LABELLED_BLOCKS = """
 1    9  0.0    4  0.5   80  0.0  yes  headline of an article
 1   80  0.0    9  0.0   60  0.1  yes  first paragraph
 1   60  0.1   80  0.0    7  0.0  yes  paragraph with a link
 1    7  0.0   60  0.1    5  0.0  yes  short last paragraph
 1    1  0.0   40  0.0   30  0.0  yes  one-word paragraph
 1    6  1.0   50  0.0   45  0.0  yes  linked sentence between paragraphs
 1    3  0.0    0  0.0    0  0.0  yes  article of three words
 1  300  0.0    3  0.0    2  1.0  yes  long paragraph
-1    1  1.0    0  0.0    1  1.0  no   menu entry
-1    2  1.0    1  1.0    9  0.0  no   last menu entry
-1   12  0.0    1  1.0   10  0.0  no   advert before an article
-1   45  0.0   30  0.0   20  0.2  no   long advert
-1   90  0.0   60  0.0   40  0.0  no   reader comment
-1   15  0.1  200  0.0    0  0.0  no   footer
-1   30  0.1    5  0.0    4  1.0  no   cookie notice
-1    5  0.0    3  0.0    4  0.0  no   form label
-1   20  0.0   12  0.3    8  1.0  no   sidebar teaser
 0   70  0.0    8  0.0   55  0.0  yes  paragraph of a plain page
 0   55  0.1   70  0.0   90  0.0  yes  paragraph of a plain page
 0   90  0.0   55  0.1    4  0.5  yes  last paragraph of a plain page
 0   25  0.0   70  0.0    0  0.0  yes  short closing paragraph
 0    8  0.0    2  1.0   70  0.0  yes  headline of a plain page
 0    6  0.0   60  0.0   50  0.0  yes  subheading of a plain page
 0   30  0.0    0  0.0    0  0.0  yes  page of one paragraph
 0   40  0.0    1  1.0   30  0.0  yes  first paragraph below a menu
 0   35  0.0    2  1.0    0  0.0  yes  only paragraph below a menu
 0    1  1.0    1  1.0    1  1.0  no   unmarked menu entry
 0    4  1.0    1  1.0   60  0.0  no   link above a text
 0   20  0.9    3  1.0    5  1.0  no   list of links
 0   40  0.8   10  1.0   12  1.0  no   block of linked headlines
 0    5  0.6   70  0.0    3  1.0  no   links below a text
 0    6  0.0    1  1.0    2  1.0  no   label between links
 0    4  0.0    3  1.0    4  0.9  no   label between links
"""

_SIDE_TAGS = {"nav", "header", "footer", "aside", "form", "dialog", "menu", "button", "select", "figure"}
_MAIN_TAGS = {"article", "main"}
_BLOCK_TAGS = _SIDE_TAGS | _MAIN_TAGS | {
    "address", "blockquote", "body", "br", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "head", "hr", "html", "legend", "li", "ol", "p", "pre",
    "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "title", "tr", "ul"}
_VOID_TAGS = {"br", "hr", "img", "input", "link", "meta", "source", "wbr", "area", "base", "col", "embed", "track"}
_SELF_CLOSING = {"p", "li", "dt", "dd", "td", "th", "tr", "option"}  # by a sibling of the same name
_SIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav\w*|breadcrumbs?|header|masthead|footer|"
    r"side-?bar|widget|related|share|sharing|social|comments?|replies|disqus|cookies?|consent|gdpr|notices?|alert|"
    r"popup|modal|newsletter|subscribe|signup|login|search|pagination)(?=$|[\s_-])", re.I)
_LAYOUT_NAME = re.compile(r"(?:^|[_-])(?:no|has|with|without)[_-]", re.I)  # as in has-sidebar
_NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*+)>"""
    r"|<[!?][^>]*>", re.I | re.S)


class Block(NamedTuple):
    text: str
    place: int
    words: int
    linked: int


def is_side_name(names: str, in_main: bool) -> bool:
    """Whether one of an element's names tells of side matter.  Names that only say what the layout
    has or lacks don't, nor does a header within the main part, which holds the headline."""
    if not _SIDE_NAME.search(names):
        return False
    return any(not (in_main and "header" in found[0].lower())
               for name in names.split() if not _LAYOUT_NAME.search(name) for found in _SIDE_NAME.finditer(name))


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded."""
    blocks: list[Block] = []
    pieces: list[str] = []
    linked = link_depth = 0
    places: list[tuple[str, int]] = []  # open elements that mark a place

    def close() -> None:
        nonlocal linked
        words = html.unescape("".join(pieces)).split() if pieces else ()
        if words:
            blocks.append(Block(" ".join(words), places[-1][1] if places else 0, len(words), min(linked, len(words))))
        pieces.clear()
        linked = 0

    at = 0
    for mark in _MARKUP.finditer(page):
        if mark.start() > at:
            run = page[at:mark.start()]
            pieces.append(run)
            linked += len(run.split()) if link_depth else 0
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            link_depth = 0 if mark[2] else 1
        if tag in _BLOCK_TAGS:
            close()
        if mark[2]:
            if any(name == tag for name, _ in places):
                close()
                while places.pop()[0] != tag:
                    pass
        elif tag not in _VOID_TAGS:
            if tag in _SELF_CLOSING and places and places[-1][0] == tag:
                places.pop()
            place = places[-1][1] if places else 0
            names = " ".join(filter(None, (part for found in _NAMED.findall(mark[4]) for part in found)))
            if tag == "main" and not any(name in _SIDE_TAGS for name, _ in places):
                inner = 1  # whatever the elements around it are called
            elif place == -1 or tag in _SIDE_TAGS and not (place == 1 and tag in ("header", "figure")) \
                    or names and tag not in ("html", "body") and is_side_name(names, place == 1):
                inner = -1
            else:
                inner = 1 if tag in _MAIN_TAGS else place
            # Elements that change the place are remembered, and those of the same name inside them.
            if inner != place or any(name == tag for name, _ in places):
                close()
                places.append((tag, inner))
    pieces.append(page[at:])
    close()
    return blocks


def describe(blocks: list[Block]) -> np.ndarray:
    """A row of FEATURES for every block.  If a page marks its main part, unmarked blocks stand aside."""
    place = np.array([b.place for b in blocks])
    words = np.array([0, *(b.words for b in blocks), 0], float)
    links = np.array([0, *(b.linked / b.words for b in blocks), 0], float)
    if (place == 1).any():
        place = np.where(place == 1, 1, -1)
    return np.column_stack([place, words[1:-1], links[1:-1], words[:-2], links[:-2], words[2:], links[2:]])


def grow_tree(features: np.ndarray, labels: np.ndarray, depth: int = 5):
    """A binary tree of (feature, cutoff, below, above) with the lowest Gini impurity at every split."""
    share = labels.mean()
    if depth == 0 or share in (0, 1):
        return bool(share >= 0.5)
    best = (share * (1 - share) * len(labels), None, None)
    for feature in range(features.shape[1]):
        values = np.unique(features[:, feature])
        for cutoff in (values[1:] + values[:-1]) / 2:
            below = features[:, feature] < cutoff
            impurity = sum(part.mean() * (1 - part.mean()) * len(part) for part in (labels[below], labels[~below]))
            if impurity < best[0] - 1e-9:
                best = impurity, feature, cutoff
    if best[1] is None:
        return bool(share >= 0.5)
    below = features[:, best[1]] < best[2]
    return (best[1], best[2], grow_tree(features[below], labels[below], depth - 1),
            grow_tree(features[~below], labels[~below], depth - 1))


def train() -> tuple:
    rows = [line.split(None, len(FEATURES) + 1) for line in LABELLED_BLOCKS.strip().splitlines()]
    return grow_tree(np.array([r[:len(FEATURES)] for r in rows], float),
                     np.array([r[len(FEATURES)] == "yes" for r in rows], float))


def is_content(tree, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        tree = tree[2] if row[tree[0]] < tree[1] else tree[3]
    return tree


def main_text(page: str | None, tree) -> str:
    """The article's blocks joined by spaces; empty for a null or empty page."""
    blocks = read_blocks(page or "")
    if not blocks:
        return ""
    return " ".join(b.text for b, row in zip(blocks, describe(blocks)) if is_content(tree, row))


def extract(pages: DataFrame, keep: list[str | Column], page: str = "html") -> DataFrame:
    """The columns ``keep`` with the main text of every whole page and its number of characters."""
    rows = pages.select(*keep, F.col(page).alias("__page"))
    schema = rows.drop("__page").withColumns({"text": F.lit(""), "n_chars": F.lit(0).cast("long")}).schema
    tree = train()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py(), tree) for p in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                schema.names)

    return rows.mapInArrow(run, schema)
