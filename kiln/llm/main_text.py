"""Main text of web pages by a minimum cut between content and boilerplate.

A page becomes a row of text blocks. A classifier's log-odds are each block's
link to the terminals ``content`` and ``boilerplate``; neighbours on the page
and in the element tree are linked by smoothness edges. The minimum cut, found
by maximum flow, labels all blocks at once, so a short line inside an article
stays with it.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.linear import fit_logistic
from kiln.sources.tables import read_table

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)([^>]*)(?:>|\Z)", re.S)
#: Elements whose content is not markup, and those whose text is never read on the page.
RAW = frozenset(("script", "style", "title", "textarea", "noscript", "iframe", "xmp"))
UNREAD = frozenset(("template", "svg", "math", "select", "button", "object", "canvas", "audio", "video", "datalist"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
INLINE = frozenset((
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"))
CLOSES_ITSELF = frozenset(("p", "li", "dt", "dd", "tr", "td", "th", "option"))
CONTENT_TAGS = frozenset(("article", "main"))
BOILERPLATE_TAGS = frozenset(("nav", "footer", "aside", "form", "menu", "dialog"))
#: Whole names of page parts other than the main text. Those in the group ``others`` hold texts by others, often as articles.
BOILERPLATE_NAMES = re.compile(
    r"(?<![^\s\"'])(?:(?:site|page|main|primary|secondary|top|bottom|post|entry|social|cookie)[-_])?"
    r"(?:(?P<others>comments?|disqus|recommend\w*|related|replies|respond)|ads?|advert\w*|banner|breadcrumbs?|consent|cookies?|"
    r"disclaimer|footer|gdpr|login|masthead|menu|modal|nav\w*|newsletter|notices?|pag(?:er|ination)|popup|promo\w*|share|sharing|"
    r"sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[-_](?:area|articles?|banner|bar|block|box|buttons?|form|links?|list|notice|posts?|section|stories))?(?![^\s\"'])", re.I)
NAMED = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

#: ``NAMED_SIDE`` and ``NAMED_OTHERS`` rest on a name alone, the other roles on the kind of element.
CONTENT, UNKNOWN, NAMED_SIDE, NAMED_OTHERS, BOILERPLATE, HIDDEN = 1, 0, -1, -2, -3, -4
ROLE_ODDS = {CONTENT: 5.0, UNKNOWN: 0.0, NAMED_SIDE: -4.0, NAMED_OTHERS: -4.0, BOILERPLATE: -5.0}
#: Odds of a name on pages without article or main elements, whose main text may lie in the named element itself.
LONE_NAME_ODDS = -2.0


#: Block weights for pages that never name their parts, in the order of ``describe``: long text, sentence ends and
#: paragraphs speak for content, links and list items against it.
PLAIN_WEIGHTS = np.array([1.0, -4.0, 1.5, 1.0, 0.5, -1.0, 0.7, -0.7], np.float32)


class Block(NamedTuple):
    text: str
    role: int
    parent: int
    tag: str
    linked: int


def _role(tag: str, attributes: str, outer: int) -> int:
    """What an element says about its text.

    Inside navigation, footers and the like all is boilerplate. A name is a
    weaker hint: main elements end it, and so do articles, except among
    comments and related texts, which are often articles themselves.
    """
    if outer == HIDDEN or tag in UNREAD:
        return HIDDEN
    if outer == BOILERPLATE or tag in BOILERPLATE_TAGS or (tag == "header" and outer != CONTENT):
        return BOILERPLATE
    if tag == "main":
        return CONTENT
    if tag not in ("html", "body") and attributes:
        names = [n["others"] for m in NAMED.finditer(attributes) for n in BOILERPLATE_NAMES.finditer(m[1])]
        if any(names):
            return NAMED_OTHERS
        if names and tag not in CONTENT_TAGS and outer != NAMED_OTHERS:
            return NAMED_SIDE
    return CONTENT if tag in CONTENT_TAGS and outer != NAMED_OTHERS else outer


def split_blocks(page: str) -> list[Block]:
    """Text blocks in page order, white space collapsed and character references decoded."""
    blocks, parts, linked, at = [], [], 0, 0
    stack, number, opened = [("", UNKNOWN, 0)], 0, {}

    def flush(tag: str) -> None:
        nonlocal linked
        if parts and (text := " ".join("".join(parts).split())) and stack[-1][1] != HIDDEN:
            blocks.append(Block(text, stack[-1][1], stack[-1][2], tag, linked))
        parts.clear()
        linked = 0

    def close(tag: str) -> None:
        while stack[-1][0] != tag:
            opened[stack.pop()[0]] -= 1
        opened[stack.pop()[0]] -= 1

    def read(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text) if opened.get("a") else 0

    while m := TAG.search(page, at):
        read(page[at:m.start()])
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        ends, attributes = m[1] or m[4], m[3] or m[6] or ""
        if tag in RAW and not ends:
            end = re.compile(f"</{tag}", re.I).search(page, at)
            at = end.start() if end else len(page)
            continue
        if tag not in INLINE:
            flush(stack[-1][0])
        if ends:
            if opened.get(tag):
                close(tag)
        elif tag not in VOID:
            if tag in CLOSES_ITSELF and stack[-1][0] == tag:
                close(tag)
            number += tag not in INLINE
            role = _role(tag, attributes, stack[-1][1])
            if role != stack[-1][1] and tag in INLINE:
                flush(stack[-1][0])
            stack.append((tag, role, stack[-1][2] if tag in INLINE or tag in CLOSES_ITSELF else number))
            opened[tag] = opened.get(tag, 0) + 1
    read(page[at:])
    flush(stack[-1][0])
    return blocks


def describe(blocks: list[Block]) -> np.ndarray:
    """Length, link, sentence and tag features of blocks; nothing about their role."""
    return np.array([(
        np.log1p(len(b.text)) / 5, min(1.0, b.linked / len(b.text)), b.text[-1] in ".!?:;\"'", b.text.count(" ") >= 10,
        b.tag in ("p", "b", "blockquote", "pre"), b.tag in ("li", "a"), b.tag[:1] == "h" and b.tag[1:].isdigit(),
    ) for b in blocks], np.float32).reshape(-1, 7)


def minimum_cut(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node stays with the content terminal.

    ``odds`` are capacities from content (positive) or to boilerplate
    (negative). Supply is pushed along shortest augmenting paths; nodes that
    can no longer reach any demand are content, and are not visited again.
    """
    spare, room, content = list(odds), [{} for _ in odds], [False] * len(odds)
    for a, b, w in edges:
        room[a][b] = room[a].get(b, 0) + w
        room[b][a] = room[b].get(a, 0) + w
    for source in range(len(odds)):
        while spare[source] > 1e-9 and not content[source]:
            came, queue, sink = {source: source}, deque([source]), -1
            while queue and sink < 0:
                a = queue.popleft()
                for b, w in room[a].items():
                    if w > 1e-9 and b not in came and not content[b]:
                        came[b] = a
                        if spare[b] < -1e-9:
                            sink = b
                            break
                        queue.append(b)
            if sink < 0:
                for a in came:
                    content[a] = True
                break
            path = [sink]
            while path[-1] != source:
                path.append(came[path[-1]])
            flow = min(spare[source], -spare[sink], *(room[a][b] for b, a in zip(path, path[1:], strict=False)))
            spare[source] -= flow
            spare[sink] += flow
            for b, a in zip(path, path[1:], strict=False):
                room[a][b] -= flow
                room[b][a] += flow
    return content


def main_text(page: str | None, weights: np.ndarray) -> str:
    """The content blocks of a page, joined by one space; empty for a null or empty page."""
    blocks = split_blocks(page or "")
    if not blocks:
        return ""
    odds = describe(blocks) @ weights[:-1] + weights[-1]
    by_role = ROLE_ODDS
    if all(b.role != CONTENT for b in blocks):
        by_role = ROLE_ODDS | {NAMED_SIDE: LONE_NAME_ODDS, NAMED_OTHERS: LONE_NAME_ODDS}
    odds = [float(np.clip(o, -3, 3)) + by_role[b.role] for o, b in zip(odds, blocks, strict=True)]
    edges, last = [], {}
    for i, b in enumerate(blocks):
        if i:
            edges.append((i - 1, i, 0.5))
        if b.parent in last:
            edges.append((last[b.parent], i, 1.0))
        last[b.parent] = i
    return " ".join(b.text for b, keep in zip(blocks, minimum_cut(odds, edges), strict=True) if keep)


def fit_block_weights(pages: DataFrame, sample_pages: int = 400) -> np.ndarray:
    """Train the block classifier on about ``sample_pages`` pages that name their parts.

    Blocks inside article or main elements count as content, blocks inside
    navigation, footers and parts named like them as boilerplate. Where the
    sample has no such pages, ``PLAIN_WEIGHTS`` judge a block by its make-up.
    """
    n = max(1, pages.count())
    draw = F.pmod(F.xxhash64("html"), F.lit(1 << 30)) / float(1 << 30)

    @F.pandas_udf("array<struct<x: array<float>, y: int>>")
    def rows(texts: pd.Series) -> pd.Series:
        def one(page):
            blocks = [b for b in split_blocks(page) if b.role != UNKNOWN]
            return [{"x": x, "y": int(b.role == CONTENT)} for x, b in zip(describe(blocks), blocks, strict=True)]
        return texts.map(one)

    sample = pages.filter("html is not null").filter(draw < sample_pages / n).select(F.explode(rows("html")).alias("r"))
    counts = sample.groupBy("r.x", "r.y").count().toPandas()
    if counts["y"].nunique() < 2:
        return PLAIN_WEIGHTS
    counts = counts.assign(key=counts["x"].map(tuple)).sort_values(["key", "y"])
    return fit_logistic(np.stack(counts["x"]).astype(np.float32), counts["y"].to_numpy(np.float32))


def main_text_column(page: Column, weights: np.ndarray) -> Column:
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(lambda p: main_text(p, weights))
    return extract(page)


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored web page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    text = pages.select("page_id", "url", main_text_column(F.coalesce("html", F.lit("")), fit_block_weights(pages)).alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))
