"""Main text of web pages by tag-path ratios.

Text is grouped by its root-to-leaf tag path. Per path, text length and punctuation
are taken per block; both ratios are smoothed with those of the section around the
path, multiplied, and paths far below the page's typical sentence are dropped. Article text
has long, punctuated blocks; menus, footers and link lists have many short ones.

Elements that say what they are (navigation, forms, adverts, reader comments) are
left out first, unless they hold the article itself, and an article or main element
counts as one section.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from functools import lru_cache
from statistics import median
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments, elements whose content is not markup, tags with quoted attributes, declarations.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
    "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
SECTIONS = {"article", "main", "section", "div", "body", "html"}
GROUPS = {"td", "blockquote", "ul", "ol", "table"}
DROPPED = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "object", "canvas"}
# Class, id and role names that mark an element as no part of the article.
DROPPED_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# Names of reader comments, which are left out however long they are.
COMMENT_NAMES = {"comment", "comments", "disqus"}
# An open element of the first kind ends where one of the second kind starts.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "option": {"option"},
}


class Block(NamedTuple):
    """A piece of text, the paths and marked elements around it, and how many of its characters are links."""

    text: str
    path: str
    section: str
    group: str
    article: int
    marks: tuple[int, ...]
    linked: int


@lru_cache(maxsize=10_000)
def _names(attributes: str) -> tuple[frozenset[str], frozenset[str]]:
    """Class, id and role names of an element with their first and last parts, and all single words.

    ``site-footer`` also counts as ``site`` and ``footer``.
    """
    found = " ".join("".join(groups) for groups in NAMES.findall(attributes)).lower()
    parts = [re.split("[-_]+", name) for name in found.split()]
    return frozenset([*found.split(), *[p[0] for p in parts], *[p[-1] for p in parts]]), frozenset(re.findall("[a-z]+", found))


@lru_cache(maxsize=10_000)
def _only_comments(attributes: str) -> bool:
    """Whether an element holds reader comments: one name says just that, or all names begin with it."""
    found = " ".join("".join(groups) for groups in NAMES.findall(attributes)).lower().split()
    begin = [re.split("[-_]+", name)[0] in COMMENT_NAMES for name in found]
    return not COMMENT_NAMES.isdisjoint(found) or bool(begin) and all(begin)


def _without_marked(blocks: list[Block], marked_articles: dict[int, tuple[int, ...]]) -> list[Block]:
    """Leave out marked elements, but for those with most of the article's punctuated text.

    The article is the longest article or main element. One inside a marked element
    counts if no other exists and it is longer than the text beside it, as far as no
    further element marks that; otherwise the whole page counts as the article.
    """
    weights = [len(b.text) if PUNCTUATION.search(b.text) else 1 for b in blocks]
    articles: dict[int, int] = defaultdict(int)
    for block, weight in zip(blocks, weights):
        if block.article:
            articles[block.article] += weight
    open_articles = articles.keys() - marked_articles.keys()
    article = max(sorted(open_articles or articles), key=articles.__getitem__, default=0)
    if article in marked_articles:
        around = set(marked_articles[article])
        if articles[article] <= sum(w for b, w in zip(blocks, weights) if not b.article and around.issuperset(b.marks)):
            article = 0
    total, inside = 0, defaultdict(int)
    for block, weight in zip(blocks, weights):
        if not article or block.article == article:
            total += weight
            for mark in block.marks:
                inside[mark] += weight
    return [b for b in blocks if all(2 * inside[mark] > total for mark in b.marks)]


def page_blocks(page: str) -> list[tuple[str, str, str]]:
    """Blocks of text in page order, each with its tag path and the path of its section.

    Menus, forms, scripts and other elements that are no article text are left out.
    Lists, tables and quotes belong to the section around them, unless most of their
    text is links.
    """
    # Open elements: tag, path, section path, list path, number of the article, marked elements around, whether in a link.
    stack = [("", "", "", "", 0, (), False)]
    blocks: list[Block] = []
    parts: list[str] = []
    marked_articles: dict[int, tuple[int, ...]] = {}
    comments: set[int] = set()
    at, linked, number = stack[0], 0, 0

    def end_block() -> None:
        if text := " ".join("".join(parts).split()):
            blocks.append(Block(text, *at[1:6], linked))
        parts.clear()

    position = 0
    for token in [*TOKEN.finditer(page), None]:
        text = page[position : token.start() if token else len(page)]
        if text:
            if not parts or not "".join(parts).strip():
                at, linked = stack[-1], 0
            parts.append(html.unescape(text) if "&" in text else text)
            linked += len(parts[-1].strip()) if stack[-1][6] else 0
        if not token:
            break
        position = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        if token[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
                if tag in INLINE and stack[i][0] not in INLINE:
                    break
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == "p" or tag in CLOSED_BY.get(stack[i][0], ()):
                    del stack[i:]
                    break
                if stack[i][0] not in INLINE:
                    break
        _, path, section, group, article, marks, in_link = stack[-1]
        names, words = _names(token[4]) if token[4] else (frozenset(), frozenset())
        path = f"{path}/{'.'.join((tag, *sorted(words)))}"
        core = tag in ("article", "main")
        number += 1
        if tag not in ("html", "body"):
            marked = tag in DROPPED or not names.isdisjoint(DROPPED_NAMES) and not (core and not article)
            if marked or (tag == "header" or "header" in names) and not article and not core:
                marks = (*marks, number)
            if token[4] and _only_comments(token[4]):
                comments.add(number)
                marks = (*marks, number)
        if tag in SECTIONS and not article:
            section, group = path, ""
        elif tag in GROUPS and not article:
            group = path
        if core and not article:
            article = number
            if marks:
                marked_articles[number] = marks
        stack.append((tag, path, section, group, article, marks, in_link or tag == "a"))
    end_block()
    blocks = _without_marked([b for b in blocks if comments.isdisjoint(b.marks)], marked_articles)
    links: dict[str, int] = defaultdict(int)
    for block in blocks:
        links[block.group] += 2 * block.linked - len(block.text)
    return [(b.text, b.path, b.group if b.group and links[b.group] > 0 else b.section) for b in blocks]


def main_text(page: str | None, own_share: float = 0.2, threshold: float = 0.1) -> str:
    """Text of the article: its blocks in page order, joined by one space.

    ``own_share`` is the weight of a path's own ratios against its section's;
    paths under ``threshold`` times the median score of punctuated blocks are dropped.
    """
    blocks = page_blocks(page or "")
    if any("/article" in section or "/main" in section for _, _, section in blocks):
        blocks = [b for b in blocks if "/article" in b[2] or "/main" in b[2]]
    sums: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for text, path, section in blocks:
        length, points = len(text), len(PUNCTUATION.findall(text))
        for key in (path, f"section {section}"):
            total = sums[key]
            total[0] += 1
            total[1] += length
            total[2] += points

    def score(path: str, section: str) -> float:
        own, around = sums[path], sums[f"section {section}"]
        length, points = (own_share * own[i] / own[0] + (1 - own_share) * around[i] / around[0] for i in (1, 2))
        return length * (1 + points)

    scores = {(path, section): score(path, section) for _, path, section in blocks}
    typical = [scores[path, section] for text, path, section in blocks if PUNCTUATION.search(text)] or scores.values()
    least = threshold * median(typical or [0])
    return " ".join(text for text, path, section in blocks if scores[path, section] >= least)


def main_text_column(page: Column) -> Column:
    """Main text of whole pages; NULL and pages without text give an empty string."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extract.asNondeterministic()(page)
