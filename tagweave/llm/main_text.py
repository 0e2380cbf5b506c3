"""Extract the main text of web pages from flat text blocks.

A page is cut into blocks of text at its block-level tags. A small decision
tree tells main text from menus, adverts and the like by the block's number
of words and share of linked words, those of the blocks before and after it,
and what the elements around it are called. The tree is trained on the
labelled table below. An element that is called like a menu or a form but holds
most of the page's words is a frame around them and does not count.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tagweave.llm.common import map_batches, whole_text
from tagweave.sources.tables import read_table

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "aside", "main")

#: Blocks labelled by hand: the features, then 1 for main text.
LABELLED = """
40 0.00 12 0.00 55 0.00 0 1 1
55 0.02 40 0.00 30 0.00 0 1 1
3 0.00 0 0.00 60 0.00 0 1 1
5 0.00 8 0.00 45 0.00 0 1 1
1 0.00 30 0.00 25 0.00 0 1 1
9 0.00 9 0.00 80 0.00 0 1 1
120 0.05 60 0.00 90 0.10 0 1 1
18 0.33 70 0.00 40 0.00 0 1 1
2 0.00 1 1.00 33 0.00 0 1 1
7 0.00 48 0.00 14 0.00 0 1 1
12 0.60 64 0.00 51 0.00 0 1 1
1 0.00 1 0.00 1 0.00 0 1 1
2 0.00 2 0.00 3 0.00 0 1 1
6 0.00 4 0.00 2 0.00 0 1 1
15 0.00 3 0.00 0 0.00 0 1 1
33 0.00 2 0.00 9 0.00 0 1 1
70 0.00 6 0.00 10 0.20 0 1 1
4 0.00 55 0.00 8 0.00 0 1 1
11 0.00 90 0.00 12 0.00 0 1 1
48 0.00 8 0.00 5 0.00 0 1 1
8 0.50 7 0.00 6 0.00 0 1 1
3 1.00 25 0.00 11 0.00 0 1 1
2 1.00 60 0.00 44 0.00 0 1 1
1 0.00 1 1.00 1 0.00 0 1 1
5 0.00 1 1.00 4 0.00 0 1 1
8 0.00 2 1.00 10 0.00 0 1 1
20 0.00 1 1.00 0 0.00 0 1 1
3 0.00 4 0.90 2 1.00 0 1 1
80 0.00 5 0.00 70 0.00 0 0 1
64 0.06 80 0.00 52 0.00 0 0 1
35 0.00 64 0.06 3 1.00 0 0 1
28 0.10 6 0.00 90 0.00 0 0 1
7 0.00 2 1.00 85 0.00 0 0 1
6 0.00 44 0.00 71 0.00 0 0 1
14 0.00 33 0.00 40 0.00 0 0 1
22 0.00 55 0.00 2 1.00 0 0 1
4 0.00 61 0.00 58 0.00 0 0 1
60 0.00 1 1.00 62 0.00 0 0 1
45 0.00 2 1.00 7 0.00 0 0 1
90 0.02 0 0.00 0 0.00 0 0 1
38 0.00 3 1.00 1 1.00 0 0 1
1 1.00 0 0.00 1 1.00 1 0 0
1 1.00 1 1.00 1 1.00 1 0 0
2 1.00 1 1.00 8 0.00 1 0 0
8 0.00 2 1.00 10 0.00 1 0 0
30 0.00 60 0.00 12 0.00 1 0 0
45 0.00 20 0.00 38 0.00 1 0 0
12 0.10 70 0.00 0 0.00 1 0 0
9 0.00 55 0.00 0 0.00 1 1 0
25 0.00 40 0.00 60 0.00 1 1 0
3 1.00 40 0.00 50 0.00 1 1 0
60 0.00 18 0.00 22 0.00 1 1 0
90 0.00 75 0.00 80 0.00 1 0 0
7 0.00 95 0.00 62 0.00 1 0 0
16 0.00 31 0.00 88 0.00 1 0 0
52 0.05 66 0.00 47 0.00 1 1 0
2 0.00 1 1.00 58 0.00 1 0 0
1 1.00 0 0.00 1 1.00 0 0 0
2 1.00 1 1.00 3 1.00 0 0 0
3 1.00 2 1.00 70 0.00 0 0 0
5 0.80 3 1.00 2 1.00 0 0 0
10 0.90 45 0.00 6 1.00 0 0 0
4 0.00 2 1.00 1 1.00 0 0 0
6 0.00 3 1.00 2 1.00 0 0 0
5 0.00 2 1.00 0 0.00 0 0 0
9 0.20 4 1.00 0 0.00 0 0 0
"""

#: Elements whose content is never text of the page.
_HIDDEN = "script|style|noscript|template|svg|iframe|object|select|textarea|button|title|annotation"
_TOKEN = re.compile(
    rf"<!--(?:.*?-->|.*)|<({_HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+|[^>]*)>""",
    re.I | re.S,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span "
    "strike strong sub sup time tt u var wbr "
    "math semantics mrow mi mn mo ms mtext mspace msup msub msubsup mfrac msqrt mroot munder mover munderover".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are closed by the next of their kind or by their parent.
_OPEN_ENDED = frozenset("p li dt dd tr td th thead tbody tfoot option optgroup colgroup".split())
_ASIDE_TAGS = frozenset("nav footer aside form head menu dialog".split())
_MAIN_TAGS = frozenset("article main".split())
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Classes that say what a layout has, not what an element is.
_LAYOUT = re.compile(r"(?<!\S)(?:(?:has|with|without|no)[_-]\S+|\S+[_-]layout)(?!\S)", re.I)
_ASIDE = re.compile(
    r"(?<![^\s_-])(ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo(?:tion)?|nav(?:bar|igation)?|menu|breadcrumbs?|"
    r"sidebar|side|aside|footer|header|masthead|comments?|comment-list|replies|disqus|cookies?|consent|gdpr|notice|notification|"
    r"alert|popup|modal|overlay|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|widget|pagination|"
    r"pager|tags|toolbar|search|complementary|contentinfo|dialog)(?![^\s_-])",
    re.I,
)
#: What may be called so and yet be a frame around the main text.
_FRAMES = frozenset("form header sidebar side nav navbar navigation menu search toolbar widget login".split())
#: What holds articles that are not the page's own.
_APART = frozenset(
    "aside nav footer menu dialog sidebar side comment comments comment-list replies disqus related recommended sponsored promo "
    "widget".split()
)


def text_blocks(page: str) -> tuple[list[str], np.ndarray]:
    """The blocks of a page in order, and their features."""
    blocks, rows = [], []
    parts: list[str] = []
    linked = 0
    #: Elements around the place: tag, the last one called aside or -1, in what is no frame, apart, in the main text.
    outside = ("", -1, False, False, False)
    around: list[tuple[str, int, bool, bool, bool]] = []
    within = outside
    #: For each element called aside the one around it, and its words without links.
    parents: list[int] = []
    held: list[int] = []
    total = 0
    link = False

    def close() -> None:
        nonlocal parts, linked, total
        if text := " ".join("".join(parts).split()):
            count = text.count(" ") + 1
            blocks.append(text)
            rows.append((count, min(1.0, linked / count), within[1], within[4]))
            if not within[2]:
                total += max(0, count - linked)
                if within[1] >= 0:
                    held[within[1]] += max(0, count - linked)
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text)
            parts.append(text)
            if link:
                linked += len(text.split())

    # After the last ">" no tag can end, so none needs to be looked for.
    end = page.rfind(">") + 1
    page = page[:end] + page[end:].split("<!--")[0].replace("<", "&lt;")
    opened: Counter[str] = Counter()
    at = 0
    for token in _TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            link = not token[2]
        elif tag == "br":
            parts.append(" ")
        if not tag or tag in _INLINE or tag == "br":
            continue
        close()
        if tag in _VOID or tag in _OPEN_ENDED:
            continue
        if token[2]:
            while opened[tag]:
                closed = around.pop()[0]
                opened[closed] -= 1
                if closed == tag:
                    break
        else:
            # The id of a section in the main text names its subject, unless it is just a word such as "comments".
            names = " ".join(
                value for kind, *values in _NAMED.findall(token[4] or "") for value in values
                if value and not (within[4] and kind.lower() == "id" and not _ASIDE.fullmatch(value))
            )
            called = {x.lower() for x in _ASIDE.findall(_LAYOUT.sub("", names))} if tag not in ("html", "body") else set()
            _, last, solid, apart, main = within
            if main:
                called.discard("header")
            solid = solid or tag in _ASIDE_TAGS and tag != "form" or not called <= _FRAMES
            apart = apart or tag in _APART or not _APART.isdisjoint(called)
            if tag == "main" or tag == "article" and not apart:
                last = -1
            elif tag in _ASIDE_TAGS or tag == "header" and not main or called and tag not in _MAIN_TAGS:
                parents.append(last)
                held.append(0)
                last = len(held) - 1
            opened[tag] += 1
            around.append((tag, last, solid, apart, main or tag in _MAIN_TAGS))
        within = around[-1] if around else outside
    add(page[at:])
    close()
    for i in range(len(held) - 1, -1, -1):
        if parents[i] >= 0:
            held[parents[i]] += held[i]
    aside = []
    for parent, count in zip(parents, held):
        aside.append(2 * count <= total or parent >= 0 and aside[parent])
    aside.append(False)  # for -1
    table = np.array([(*row[:2], aside[row[2]], row[3]) for row in rows], float).reshape(-1, 4)
    beside = np.pad(table[:, :2], ((1, 1), (0, 0)))
    return blocks, np.hstack((table[:, :2], beside[:-2], beside[2:], table[:, 2:]))


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6):
    """A decision tree: a label, or (feature, limit, tree up to the limit, tree above it)."""
    if depth == 0 or labels.min() == labels.max():
        return bool(labels.mean() >= 0.5)
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(len(y) * y.mean() * (1 - y.mean()) for y in (labels[low], labels[~low]))
            best = min(best, (impurity, feature, float(limit)))
    impurity, feature, limit = best
    if impurity == np.inf:
        return bool(labels.mean() >= 0.5)
    low = rows[:, feature] <= limit
    return feature, limit, grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1)


def is_main(tree, rows: np.ndarray) -> np.ndarray:
    """Which rows the tree takes for main text."""
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    feature, limit, low, high = tree
    return np.where(rows[:, feature] <= limit, is_main(low, rows), is_main(high, rows))


def trained_tree():
    table = np.array([line.split() for line in LABELLED.strip().splitlines()], float)
    return grow_tree(table[:, :-1], table[:, -1])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row.

    Character references are decoded and white space within a block becomes
    one space; blocks are joined by an empty line. The text is empty if a
    page has none or its html is null or empty. Broken markup is read as far
    as it goes. Rows that repeat get a result each.
    """
    rows = pages.select("page_id", "url", whole_text("html").alias("html"))
    kind = {f.name: f.dataType.simpleString() for f in rows.schema}
    tree = trained_tree()

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = []
        for page in batch.column(2).to_pylist():
            blocks, features = text_blocks(page)
            texts.append("\n\n".join(b for b, keep in zip(blocks, is_main(tree, features)) if keep))
        columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    return map_batches(rows, extract, f"page_id {kind['page_id']}, url {kind['url']}, text string, n_chars bigint")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))
