"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page is cut into blocks of text at its block-level tags. A block is described
by its words and link density, those of its neighbours, and the kind of section
around it. A decision tree trained on `LABELLED_BLOCKS` tells article text from
menus, notices, adverts and the like; the article's blocks are the page's text.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

FEATURES = ("words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after", "section", "heading")
#: Section of a block: page furniture, none in particular, or an article. Nothing inside a foreign one is the page's own text.
FOREIGN, FURNITURE, PLAIN, ARTICLE = -2, -1, 0, 1

#: One line per block: the features in the order of FEATURES, then 1 for article text and 0 for anything else.
LABELLED_BLOCKS = """
1 1.0 0 0.0 1 1.0 -1 0 0
1 1.0 1 1.0 1 1.0 -1 0 0
2 1.0 1 1.0 12 0.0 -1 0 0
14 0.0 1 1.0 9 0.0 -1 0 0
45 0.0 3 1.0 12 0.0 -1 0 0
120 0.02 30 0.0 8 0.5 -1 0 0
9 0.1 80 0.0 0 0.0 -1 0 0
25 0.0 60 0.0 0 0.0 -1 0 0
6 0.0 40 0.0 5 0.0 -1 1 0
3 0.0 1 1.0 20 0.0 -1 1 0
15 0.0 6 1.0 90 0.0 -1 0 0
4 0.0 5 0.0 140 0.0 -1 0 0
70 0.0 110 0.0 85 0.0 -1 0 0
160 0.0 95 0.1 130 0.0 -1 0 0
28 0.2 150 0.0 32 0.0 -1 0 0
12 0.0 55 0.0 75 0.0 -1 1 0
1 0.0 200 0.0 65 0.0 -1 0 0
95 0.0 12 0.0 28 0.0 -1 0 0
9 0.0 140 0.0 0 0.0 -1 0 0
16 0.1 230 0.0 0 0.0 -1 0 0
5 0.0 95 0.0 2 1.0 -1 0 0
110 0.0 120 0.0 0 0.0 -1 0 0
2 1.0 180 0.0 2 1.0 -1 0 0
75 0.0 45 0.0 10 0.0 -1 0 0
60 0.0 20 0.0 3 1.0 -1 0 0
90 0.0 10 0.2 5 0.9 -1 0 0
130 0.0 4 1.0 2 1.0 -1 0 0
10 0.0 14 0.0 60 0.0 1 1 1
2 0.0 6 0.0 2 0.0 1 1 1
1 0.0 10 0.0 150 0.0 1 0 1
2 0.0 2 0.0 1 0.0 1 0 1
80 0.0 10 0.0 95 0.0 1 0 1
150 0.05 80 0.0 12 0.0 1 0 1
35 0.3 60 0.0 70 0.1 1 0 1
7 0.0 90 0.0 11 0.1 1 0 1
3 1.0 50 0.0 60 0.0 1 0 1
12 0.6 40 0.0 30 0.0 1 0 1
4 0.0 3 1.0 5 1.0 1 0 1
110 0.0 2 1.0 7 0.0 1 0 1
1 0.0 1 0.0 9 0.0 1 1 1
8 1.0 5 0.0 4 0.0 1 0 1
20 0.0 15 0.0 10 0.3 1 0 1
2 0.0 60 0.0 3 0.0 1 0 1
6 0.0 2 0.0 1 0.0 1 0 1
3 0.0 3 0.0 2 0.0 1 0 1
1 0.0 40 0.0 0 0.0 1 0 1
9 0.0 1 0.0 14 0.0 1 0 1
30 0.0 9 0.0 2 0.0 1 0 1
5 0.0 7 0.0 3 0.0 1 1 1
13 0.0 4 0.0 8 0.0 1 0 1
1 1.0 0 0.0 1 1.0 0 0 0
2 1.0 1 1.0 3 1.0 0 0 0
5 1.0 3 1.0 4 1.0 0 0 0
6 0.9 40 0.0 5 1.0 0 0 0
4 0.0 2 1.0 3 1.0 0 0 0
3 0.0 1 1.0 2 1.0 0 1 0
5 0.0 4 0.0 3 0.0 0 0 0
8 0.0 2 1.0 70 0.0 0 1 1
6 0.0 3 1.0 45 0.0 0 1 1
60 0.0 8 0.0 75 0.0 0 0 1
90 0.1 60 0.0 4 1.0 0 0 1
40 0.0 90 0.0 6 0.9 0 0 1
25 0.0 50 0.0 40 0.0 0 0 1
18 0.05 35 0.0 28 0.0 0 0 1
5 0.0 60 0.0 80 0.0 0 0 1
4 0.0 45 0.0 50 0.0 0 0 1
30 0.8 6 1.0 12 0.9 0 0 0
22 0.7 50 0.0 9 1.0 0 0 0
3 0.0 5 0.0 2 0.0 0 0 0
2 0.0 4 0.0 6 0.0 0 0 0
7 0.0 3 0.0 1 0.0 0 0 0
1 0.0 2 0.0 3 0.0 0 0 0
10 0.0 4 0.0 3 0.0 0 0 0
6 0.0 1 0.0 0 0.0 0 0 0
4 0.0 9 0.0 5 0.0 0 1 0
11 0.0 6 0.0 0 0.0 0 0 0
45 1.0 3 1.0 60 0.0 0 0 0
70 0.9 80 0.0 40 0.95 0 0 0
38 0.85 55 0.0 90 0.0 0 0 0
120 0.75 4 1.0 65 0.05 0 0 0
12 1.0 70 0.0 11 1.0 0 0 0
9 1.0 12 1.0 10 1.0 0 0 0
14 0.95 10 1.0 85 0.0 0 0 0
3 1.0 75 0.0 40 0.0 0 0 0
55 0.3 45 0.0 60 0.1 0 0 1
42 0.25 3 1.0 30 0.0 0 0 1
80 0.15 9 1.0 11 1.0 0 0 1
38 0.0 8 0.0 2 1.0 0 0 1
12 0.0 60 0.0 9 1.0 0 0 1
14 0.1 48 0.05 33 0.0 0 0 1
10 0.0 85 0.0 3 1.0 0 0 1
8 0.0 3 0.0 2 1.0 0 0 0
5 0.0 12 1.0 4 0.0 0 0 0
"""

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section select summary table tbody"
    " td tfoot th thead title tr ul".split()
)
#: Tags that may hold other blocks; a block's section is that of the tags open around it.
SECTION_TAGS = BLOCK_TAGS - frozenset("p hr li dt dd h1 h2 h3 h4 h5 h6 option tr td th".split()) | {"button", "label", "span"}
FURNITURE_TAGS = frozenset("nav footer aside form head menu select button dialog fieldset".split())
#: Words in class, id or role attributes that name page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads adv advert advertisement adverts advertising alert banner breadcrumb breadcrumbs byline-share comment comments"
    " complementary consent contentinfo cookie cookies copyright disclaimer disqus footer gdpr login masthead menu modal nav navbar"
    " navigation newsletter notice notification pagination popup promo promoted recommended related replies reply search share"
    " sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Names of the page's own text. With one of them, an element is no furniture, whatever else it is called.
CONTENT_NAMES = frozenset("article body content entry main post story text".split())
#: A name that starts with one of these tells what is beside the element or missing from it.
BESIDE = frozenset("has no with without".split())
#: Names inside which even an article is none of the page's own.
FOREIGN_NAMES = frozenset("comment comments disqus recommended related replies reply".split())
#: Tags whose content is no text of the page.
SKIPPED_TAGS = frozenset("script style noscript template textarea iframe svg math object canvas".split())
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)|<[!?][^>]*(?:>|\Z)|</?\Z", re.S)
#: Attributes up to the tag's end or the next quoted value; quotes elsewhere than after an equals sign open none.
_UNQUOTED = re.compile(r"""(?:[^<>=]++|=(?!\s*["'])\s*+[^\s<>]*+)*+(?:=\s*(["']))?""")
_TO_ANGLE = re.compile(r"[^<>]*")
_SKIPPED_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in SKIPPED_TAGS}
# Other quoted values are matched too, so that no names are read from inside them.
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))|=\s*(?:"[^"]*"|'[^']*')""", re.I)
_NAME_PARTS = re.compile(r"[a-z]+")


def _named_section(attributes: str) -> int:
    """What the class, id and role names of an element say about it."""
    names = [_NAME_PARTS.findall(name) for found in _NAMES.findall(attributes) for name in "".join(found).lower().split()]
    named = {part for parts in names if parts and parts[0] not in BESIDE for part in parts}
    if FOREIGN_NAMES & named:
        return FOREIGN
    if any(len(parts) == 1 and parts[0] in CONTENT_NAMES for parts in names):
        return PLAIN
    return FURNITURE if FURNITURE_NAMES & named else PLAIN


def _section_of(tag: str, attributes: str, around: int) -> int:
    """The section inside a tag. An article in an element that is only named like furniture is still an article."""
    if around == FOREIGN or tag in FURNITURE_TAGS or (tag == "header" and around != ARTICLE):
        return FOREIGN
    named = _named_section(attributes) if attributes and tag not in ("html", "body", "main") else PLAIN
    if named == FOREIGN:
        return FOREIGN
    if tag in ("article", "main"):
        return ARTICLE
    return FURNITURE if FURNITURE in (around, named) else around


def _tag_end(page: str, at: int, failed: set[int]) -> int:
    """Index of the bracket that ends the tag whose attributes start at `at`; the page's length if it is cut off there, -1 if it is no tag.

    failed keeps the quoted values from which no end was found. Later tags
    that come to one of them stop there, so broken pages take linear time.
    Their tags end at the first angle bracket.
    """
    passed, end = [], at
    while True:
        found = _UNQUOTED.match(page, end)
        end = found.end()
        if not found[1]:
            if page.startswith(">", end):
                return end
            break
        if end in failed:
            break
        passed.append(end)
        end = page.find(found[1], end) + 1
        if not end:
            break
    failed.update(passed)
    end = _TO_ANGLE.match(page, at).end()
    return -1 if page.startswith("<", end) else end


def text_blocks(page: str) -> list[tuple[str, int, float, int, int]]:
    """(text, words, link density, section, heading) of each block that has text, in page order."""
    found = []
    pieces: list[tuple[str, bool]] = []
    open_tags: list[tuple[str, int]] = []
    times_open: Counter[str] = Counter()
    section, heading, in_link, at = PLAIN, 0, False, 0

    def close_block() -> None:
        if not pieces:
            return
        text = " ".join(html.unescape("".join(p for p, _ in pieces)).split())
        if text:
            linked = sum(len(p.split()) for p, is_link in pieces if is_link)
            count = text.count(" ") + 1
            found.append((text, count, min(1.0, linked / count), section, heading))
        pieces.clear()

    failed: set[int] = set()
    token = _TOKEN.search(page)
    while token:
        start, end, tag, closing = token.start(), token.end(), (token[2] or "").lower(), bool(token[1])
        attributes = ""
        if tag:
            bracket = _tag_end(page, end, failed)
            if bracket < 0:
                token = _TOKEN.search(page, end)
                continue
            attributes, end = page[end:bracket], bracket + 1
            if bracket == len(page):
                tag = ""
            elif tag in ("svg", "math") and attributes.endswith("/"):  # closes itself
                tag = ""
            elif tag in SKIPPED_TAGS and not closing:
                last = _SKIPPED_ENDS[tag].search(page, end)
                tag, end = "", last.end() if last else len(page)
        if start > at:
            pieces.append((page[at:start], in_link))
        at = end
        token = _TOKEN.search(page, at)
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            pieces.append((" ", in_link))
        if tag in BLOCK_TAGS:
            close_block()
            heading = int(not closing and len(tag) == 2 and tag[0] == "h" and tag[1].isdigit())
        if tag in SECTION_TAGS:
            if not closing:
                inner = _section_of(tag, attributes, section)
                if inner != section:
                    close_block()
                open_tags.append((tag, section))
                times_open[tag] += 1
                section = inner
            elif times_open[tag]:
                outer = section
                while True:
                    name, outer = open_tags.pop()
                    times_open[name] -= 1
                    if name == tag:
                        break
                if outer != section:
                    close_block()
                section = outer
    if at < len(page):
        pieces.append((page[at:], in_link))
    close_block()
    return found


def block_features(found: list[tuple[str, int, float, int, int]]) -> np.ndarray:
    """One row of FEATURES per block; beyond the first and last block there are no words."""
    own = np.array([b[1:] for b in found], float).reshape(-1, 4)
    own[:, 2] = np.maximum(own[:, 2], FURNITURE)
    edge = np.zeros((1, 2))
    before, after = np.vstack([edge, own[:-1, :2]]), np.vstack([own[1:, :2], edge])
    return np.hstack([own[:, :2], before, after, own[:, 2:]])


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> tuple | float:
    """A binary tree of (feature, threshold, at most, above) nodes by lowest Gini impurity; leaves hold the share of label 1."""
    share = float(labels.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[:-1] + values[1:]) / 2:
            left = rows[:, feature] <= threshold
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (left, ~left))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, threshold, left)
    if best is None:
        return share
    _, feature, threshold, left = best
    return feature, threshold, grow_tree(rows[left], labels[left], depth - 1), grow_tree(rows[~left], labels[~left], depth - 1)


@functools.cache
def article_tree() -> tuple | float:
    table = np.array([line.split() for line in LABELLED_BLOCKS.split("\n") if line], float)
    return grow_tree(table[:, :-1], table[:, -1])


def tree_shares(tree: tuple | float, rows: np.ndarray) -> np.ndarray:
    """The tree's share of label 1 for each row."""
    if isinstance(tree, float):
        return np.full(len(rows), tree)
    feature, threshold, low, high = tree
    left = rows[:, feature] <= threshold
    shares = np.empty(len(rows))
    shares[left], shares[~left] = tree_shares(low, rows[left]), tree_shares(high, rows[~left])
    return shares


def main_text(page: str | None) -> str:
    """The article's blocks, one per line; empty for a null page or one without an article."""
    found = text_blocks(page or "")
    if not found:
        return ""
    chosen = tree_shares(article_tree(), block_features(found)) > 0.5
    return "\n".join(block[0] for block, kept in zip(found, chosen, strict=True) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Takes page_id, url and html; other columns are ignored. Every row gives one
    row, repeated pages included. A page without article text, an empty one and
    a null one have an empty text. Cut-off pages give what is there.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                texts = [main_text(page) for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    source = pages.select("page_id", "url", "html")
    return source.mapInArrow(extract, f"page_id {source.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars bigint")
