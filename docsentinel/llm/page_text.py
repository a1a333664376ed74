"""Main text of web pages by tag path ratios.

A page becomes a list of text blocks, each with the path of block-level tags
from the root.  Text length and punctuation are averaged per path, smoothed in
page order and multiplied: running text scores high, lists of links and labels
low.  Paths near the best score are content.  The smallest element that holds
most of their text is the container of the main text, or the article around it
if there is one, and is kept whole, with its short lists and tables.  What markup
itself declares to be furniture (menus, adverts, forms, comments, ...) is left out
before, and so are rows of blocks that are nothing but links.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from docsentinel.sources.tables import read_table

#: Tags that format text inside a block; they often overlap, so paths skip them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split())
#: Tags without an end.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is text up to their own end tag.
RAW = frozenset("script style textarea title iframe xmp noembed noframes".split())
#: Tags that never hold the main text.
FURNITURE = frozenset(
    "head title script style noscript template iframe object svg math canvas audio video map nav aside footer form "
    "button select textarea datalist dialog menu noembed noframes".split())
#: Words in a class, id or role that name furniture.
FURNITURE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments "
    "commentlist complementary consent contentinfo cookie cookies disqus discussion footer gdpr login masthead menu "
    "modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promotion "
    "related replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar "
    "widget".split())
#: Words that say where a named element stands or how it is built, not what it is.
PLACE_NAMES = frozenset(
    "area articles bar block body bottom box button buttons card center col column container content fixed form global "
    "group header holder icons inner item items large left link links list main outer panel posts primary results right "
    "row secondary section site slot small stories text title top unit wrap wrapper".split())
#: Containers too wide to be furniture, whatever their class says.
CONTENT_ROOTS = frozenset({"html", "body", "main", "article"})
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
#: An open tag ends when the next one of its kind starts, up to the tag that holds them.
SIBLINGS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
            "option": ({"option"}, {"select"})}
#: Share of the best path's score that makes a path content.
MIN_SHARE = 0.1
#: Share of the text on content paths that the container of the main text holds.
CONTAINER_SHARE = 2 / 3

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)(?:>|\Z)""",
    re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？¿¡]")


@dataclass(slots=True)
class Element:
    tag: str
    path: int
    number: int
    furniture: bool
    article: int


@dataclass(slots=True)
class Block:
    text: str
    path: int
    element: int
    parent: int
    heading: str
    linked: bool
    article: int


def _named_furniture(attributes: str) -> bool:
    """Whether a class, id or role is a name of furniture: ``cookie-notice`` and
    ``sidebar-left`` are, ``search-for-meaning`` is not."""
    for value in _NAMES.findall(attributes):
        for name in value.strip("\"'").split():
            words = re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower().replace("_", "-").split("-")
            while len(words) > 1 and (words[-1] in PLACE_NAMES or not words[-1].isalpha()):
                words.pop()
            if words[-1] in FURNITURE_NAMES and not {"has", "with", "no", "without"} & set(words):
                return True
    return False


def blocks(page: str) -> tuple[list[Block], list[int]]:
    """Text blocks of a page in order, without furniture, and the parent of each element."""
    out: list[Block] = []
    paths: dict[tuple[int, str], int] = {}
    stack = [Element("", 0, 0, False, 0)]
    open_tags: dict[str, int] = {}
    parents = [0]
    text: list[str] = []
    plain = link = False

    def flush() -> None:
        nonlocal plain, link
        here = stack[-1]
        if text and not here.furniture and (joined := " ".join(html.unescape("".join(text)).split())):
            parent = stack[-2].number if len(stack) > 1 else 0
            out.append(Block(joined, here.path, here.number, parent, here.tag if here.tag in HEADINGS else "",
                             not plain, here.article))
        text.clear()
        plain = False

    def pop() -> None:
        open_tags[stack.pop().tag] -= 1

    at = 0
    while found := _MARKUP.search(page, at):
        text.append(page[at:found.start()])
        plain = plain or not link and any(c.isalnum() for c in text[-1])
        at = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        if tag == "br":
            text.append(" ")
        if tag == "a":
            link = not found[1]
        if tag in INLINE or tag == "br":
            continue
        flush()
        if found[1]:
            if open_tags.get(tag):
                while stack[-1].tag != tag:
                    pop()
                pop()
            continue
        if stack[-1].tag == "p":
            pop()
        ends, within = SIBLINGS.get(tag, ((), ()))
        if any(open_tags.get(t) for t in ends):
            depth = next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag in ends or stack[i].tag in within)
            if stack[depth].tag in ends:
                while len(stack) > depth:
                    pop()
        if tag in VOID:
            continue
        above = stack[-1]
        furniture = (above.furniture or tag in FURNITURE or (tag == "header" and not above.article)
                     or (tag not in CONTENT_ROOTS and _named_furniture(found[3])))
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        count = len(parents)
        parents.append(above.number)
        article = count if tag in ("article", "main") else above.article
        open_tags[tag] = open_tags.get(tag, 0) + 1
        stack.append(Element(tag, paths.setdefault((above.path, tag), len(paths) + 1), count, furniture, article))
    text.append(page[at:])
    plain = plain or not link
    flush()
    return out, parents


def _without_link_lists(found: list[Block]) -> list[Block]:
    """Leave out two or more blocks in a row that are only links, and a heading that has nothing else below."""
    keep = [True] * len(found)
    links = [b.linked and not b.heading for b in found]
    end = len(found)
    while end:
        start = end - 1
        while start >= 0 and links[start]:
            start -= 1
        if end - start > 2:
            keep[start + 1:end] = [False] * (end - start - 1)
            alone = end == len(found) or found[end].heading or found[end].parent != found[start].parent
            if start >= 0 and found[start].heading > "h1" and alone:
                keep[start] = False
        end = max(start, 0)
    return [b for b, kept in zip(found, keep) if kept]


def _within_container(content: list[Block], found: list[Block], parents: list[int]) -> list[bool]:
    """Whether each block lies in the smallest element that holds most of the content, or the article around it."""
    held = [0] * len(parents)
    for b in content:
        held[b.element] += len(b.text)
    for i in range(len(parents) - 1, 0, -1):
        held[parents[i]] += held[i]
    # Elements are numbered from the outside in, and only one chain of them can hold most of the text.
    container = max(i for i, length in enumerate(held) if length >= CONTAINER_SHARE * held[0])
    inside = [i == container for i in range(len(parents))]
    for i in range(container + 1, len(parents)):
        inside[i] = inside[i] or inside[parents[i]]
    around = {b.article for b in content if inside[b.element]}
    if len(around) == 1 and (article := around.pop()) and article < container:
        inside = [i == article for i in range(len(parents))]
        for i in range(article + 1, len(parents)):
            inside[i] = inside[i] or inside[parents[i]]
    return [inside[b.element] for b in found]


def _smooth(values: np.ndarray) -> np.ndarray:
    """Weighted mean of each value and its neighbours."""
    padded = np.pad(values, 1, mode="edge")
    return (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4


def main_text(page: str | None) -> str:
    """Content blocks of a page, joined by two line breaks; empty if there are none."""
    found, elements = blocks(page or "")
    found = _without_link_lists(found)
    in_articles = any(b.article for b in found)
    if in_articles:
        found = [b for b in found if b.article]
    if not found:
        return ""
    _, path = np.unique([b.path for b in found], return_inverse=True)
    nodes = np.bincount(path)
    score = np.ones(len(nodes))
    for measure in (lambda t: len(t), lambda t: 1 + len(_PUNCTUATION.findall(t))):
        ratio = np.bincount(path, [measure(b.text) for b in found]) / nodes
        score *= np.bincount(path, _smooth(ratio[path])) / nodes
    chosen = (score >= MIN_SHARE * score.max())[path]
    content = [b for b, taken in zip(found, chosen) if taken]
    keep = _within_container(content, found, elements)
    if not in_articles:
        # Without an article, running text may also stand outside the container.
        beside = {b.parent for b in content}
        keep = [kept or bool(taken) or b.parent in beside for b, kept, taken in zip(found, keep, chosen)]
        for i in range(len(found) - 2, -1, -1):
            keep[i] = keep[i] or (bool(found[i].heading) and keep[i + 1])
    return "\n\n".join(b.text for b, kept in zip(found, keep) if kept)


@F.pandas_udf(StringType())
def main_text_of(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_main_text(df: DataFrame, keys: list[str], markup: str = "html") -> DataFrame:
    """The ``keys`` of every page, its main ``text`` and ``n_chars`` (code points).

    Whole pages are read.  A null or empty page, and one that holds nothing but
    furniture, has an empty text.  Cut-off and badly nested markup is read as
    far as it goes; a page without markup is one block.  Rows stay one to one;
    columns other than the keys and the markup are not read.
    """
    return df.select(*keys, main_text_of(markup).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_main_text(read_table(spark, folder, "pages"), ["page_id", "url"])
