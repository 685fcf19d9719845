"""Main text of web pages by composite text density.

A block's density is its characters per tag, lowered by what links hold of it.
The main text lies where the summed density of an element's children is
highest.  The least density on the way from the page body down to that element
is the threshold that further parts of the text have to reach; where an article
or main element holds the densest one, the way begins there.  Headings,
paragraphs and the like are too short for that measure, so outside the densest
element they stay unless links hold half of their text.  So does other text in
the part of the body that holds the densest element.

Menus, comments and other parts of the frame are told from their tags and names
beforehand, so that a long one cannot pass for the article.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that stand as blocks of their own; all others run on inside a block.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is never text of the page.
UNSEEN = frozenset("head title script style noscript template svg annotation annotation-xml canvas iframe object select textarea button".split())
#: Elements that a page's head may hold; any other one begins the body.
IN_HEAD = frozenset("head title meta link base script style noscript template".split())
#: Elements that hold the frame of a page, not its article.
FRAME = frozenset("nav footer aside form menu dialog".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold running text themselves.
PROSE = HEADINGS | frozenset("p blockquote pre li dt dd td th caption figcaption summary".split())
#: Parts of class, id or role names that mark menus, adverts, notices, comments and the like.
FRAME_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice notices alert popup "
    "modal overlay newsletter subscribe subscription nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead comment "
    "comments commentlist disqus respond responses related recommended recommendations share sharing social widget toolbar pagination "
    "pager complementary contentinfo search login signup".split()
)
#: Words that say nothing of a block's content, as in ``ad-slot`` or ``share-buttons``.
LAYOUT_NAMES = frozenset(
    "area bar block bottom box button buttons container content header inline inner item items left link links list main outer page panel post "
    "posts right section site slot top unit wrap wrapper "
    "author body count entry form reply replies text thread".split()
)
#: Those of the names above that mark what readers wrote.
COMMENT_NAMES = frozenset("comment comments commentlist disqus respond responses".split())
#: Start tags that end an open element, as browsers read them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
NAME = re.compile(r"[a-z0-9]+")
OPEN_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")


def is_frame_name(name: str) -> bool:
    """Whether a whole class name, id or role names a part of the frame; ``related-work`` does not."""
    found = {word for word in NAME.findall(name) if not word.isdigit()}
    return not found.isdisjoint(FRAME_NAMES) and found <= FRAME_NAMES | LAYOUT_NAMES


class Named(NamedTuple):
    """What the names of a block say: whether it is part of the frame inside an article, outside of one, or if it is mostly links.

    ``whole`` tells that a whole name says so, not just a word as in ``with-sidebar``, and ``comments`` that it names readers' comments.
    """

    inside: bool = False
    outside: bool = False
    if_links: bool = False
    whole: bool = False
    comments: bool = False


def read_names(tag: str, attrs: list[tuple[str, str | None]]) -> Named:
    """Ids count for less than classes and roles, as they are often made from the heading of a section; a heading's own id does not count."""
    values = {key: (value or "").lower() for key, value in attrs}
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return Named(True, True, True, True, True)
    kinds = f"{values.get('class', '')} {values.get('role', '')}"
    own_id = "" if tag in HEADINGS else values.get("id", "")
    whole = [name for name in kinds.split() if is_frame_name(name)]
    whole_id = [own_id] if is_frame_name(own_id) else []
    of_readers = [name for name in whole + whole_id * (tag != "section") if not COMMENT_NAMES.isdisjoint(NAME.findall(name))]
    by_kind = not FRAME_NAMES.isdisjoint(NAME.findall(kinds))
    if_links = by_kind or not FRAME_NAMES.isdisjoint(NAME.findall(own_id))
    return Named(bool(whole or of_readers), by_kind or bool(whole_id), if_links, bool(whole or whole_id), bool(of_readers))


class PageBlocks(HTMLParser):
    """Block elements of a page in page order, each with its parent, and the texts between their borders."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.named = ["html"], [0], [Named()]
        self.chars, self.n_tags, self.link_chars, self.link_tags = [0], [1], [0], [0]
        self.texts: list[tuple[int, int, str]] = []  # border number, block, text
        self.open, self.border, self.in_link, self.unseen = [0], 0, False, []
        self.feed(OPEN_TAG.sub("", html))
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen == ["head"] and tag not in IN_HEAD:
            self.unseen.clear()
        if tag == "button" and self.tags[self.open[-1]] in PROSE and self.chars[self.open[-1]]:
            return  # part of a sentence, not a control beside the text
        if tag in UNSEEN:
            self.unseen.append(tag)
        elif tag == "body":
            self.unseen.clear()
        if self.unseen:
            return
        if tag not in BLOCKS:
            self.n_tags[self.open[-1]] += 1
            if tag == "br":
                self.handle_data(" ")
            elif tag == "a":
                self.in_link = True
                self.link_tags[self.open[-1]] += 1
            return
        while self.tags[self.open[-1]] == "p" or self.tags[self.open[-1]] in ENDED_BY.get(tag, ()):
            self.open.pop()
        self.parents.append(self.open[-1])
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.named.append(read_names(tag, attrs) if attrs else Named())
        for counts, first in ((self.chars, 0), (self.n_tags, 1), (self.link_chars, 0), (self.link_tags, 0)):
            counts.append(first)
        self.border += 1
        if tag == "hr":
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag in self.unseen:
                del self.unseen[self.unseen.index(tag) :]
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCKS:
            self.border += 1
            depth = len(self.open) - 1
            while depth and self.tags[self.open[depth]] != tag:
                depth -= 1
            if depth:
                del self.open[depth:]
        elif tag == "br":
            self.handle_startendtag(tag, [])

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in UNSEEN:
            self.handle_starttag(tag, attrs)

    def handle_data(self, data: str) -> None:
        if self.unseen == ["head"] and data.strip():
            self.unseen.clear()
        if self.unseen:
            return
        block = self.open[-1]
        self.texts.append((self.border, block, data))
        size = len(data.strip())
        self.chars[block] += size
        if self.in_link:
            self.link_chars[block] += size


def density(chars: int, tags: int, link_chars: int, link_tags: int, page_links: float) -> float:
    """Characters per tag, lowered by the links among them; ``page_links`` is the page's share of link characters."""
    if not chars:
        return 0.0
    base = math.log(chars / max(1, chars - link_chars) * link_chars + page_links * chars + math.e)
    return chars / tags * math.log(chars / max(1, link_chars) * tags / max(1, link_tags)) / math.log(base) if base > 1 else chars / tags


def frame_parts(page: PageBlocks, chars: list[int], link_chars: list[int]) -> list[bool]:
    """Whether each block belongs to the frame of the page; ``chars`` and ``link_chars`` count whole subtrees.

    A wrapper may be named after a frame part that it holds beside the article.
    It is told by holding the page's first main or article element or, where
    only a word of its name speaks of a frame, most of the page's text.  Names
    count no further where all text would go.
    """
    n = len(page.tags)
    first = next((i for tag in ("main", "article") for i in range(n) if page.tags[i] == tag and chars[i]), 0)
    wrappers = {first}
    while first:
        first = page.parents[first]
        wrappers.add(first)

    def find(trust_names: bool) -> list[bool]:
        frame, in_article = [False] * n, [False] * n
        for i in range(1, n):
            parent, names = page.parents[i], page.named[i]
            in_article[i] = in_article[parent] or page.tags[i] in ("article", "main")
            named = (names.inside if in_article[i] else names.outside) or names.if_links and 2 * link_chars[i] >= chars[i]
            sure = trust_names and page.tags[i] != "body" and (names.comments or names.whole and i not in wrappers)
            by_name = named and (sure or 2 * chars[i] < chars[0])
            frame[i] = frame[parent] or page.tags[i] in FRAME or by_name or page.tags[i] == "header" and not in_article[i]
        return frame

    frame = find(True)
    return frame if any(page.chars[i] and not frame[i] for i in range(n)) else find(False)


def main_text(html: str) -> str:
    """Text blocks of the page's article, joined by line feeds; empty where there is none."""
    page = PageBlocks(html)
    n = len(page.tags)
    totals = [list(counts) for counts in (page.chars, page.n_tags, page.link_chars, page.link_tags)]
    for i in range(n - 1, 0, -1):
        for counts in totals:
            counts[page.parents[i]] += counts[i]
    chars, link_chars = totals[0], totals[2]

    frame = frame_parts(page, chars, link_chars)
    own = [[0 if frame[i] else counts[i] for i in range(n)] for counts in (page.chars, page.n_tags, page.link_chars, page.link_tags)]
    for i in range(n - 1, 0, -1):
        for counts in own:
            counts[page.parents[i]] += counts[i]
    page_links = own[2][0] / max(1, own[0][0])
    dense = [0.0 if frame[i] else density(own[0][i], max(1, own[1][i]), own[2][i], own[3][i], page_links) for i in range(n)]
    child_sum = [0.0] * n
    for i in range(1, n):
        child_sum[page.parents[i]] += dense[i]
    best = max(range(n), key=lambda i: (child_sum[i], dense[i]))

    path = [best]
    while path[-1]:
        path.append(page.parents[path[-1]])
    articles = [k for k, i in enumerate(path) if page.tags[i] == "article"] or [k for k, i in enumerate(path) if page.tags[i] == "main"]
    if articles:
        path = path[: articles[-1] + 1]
    top, on_path = path[-1], set(path)
    inside = [i == top for i in range(n)]
    for i in range(1, n):
        inside[i] = inside[i] or inside[page.parents[i]]
    threshold = min(dense[i] for i in path if i or best == 0)
    beside = {i for i in range(1, n) if page.parents[i] in on_path and i not in on_path and dense[i] >= threshold}
    # In an article, a heading or paragraph is text even where all of it is a link.
    always = HEADINGS | {"p"} if articles else frozenset()
    prose = {i for i in range(1, n) if inside[i] and (page.tags[i] in always or page.tags[i] in PROSE and 2 * own[2][i] < own[0][i])}
    chosen = {best} | beside | prose
    around = {i for i in path if i and page.tags[i] != "body"}
    kept = [False] * n
    for i in range(n):
        kept[i] = not frame[i] and (i in chosen or i > 0 and kept[page.parents[i]])
    for i in range(1, n):
        if page.parents[i] in around:
            around.add(i)
        if i in around and not frame[i] and 2 * page.link_chars[i] < page.chars[i]:
            kept[i] = True

    blocks = ("".join(text for _, block, text in run if kept[block]) for _, run in groupby(page.texts, key=lambda part: part[0]))
    return "\n".join(text for text in (" ".join(block.split()) for block in blocks) if text)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the column ``text``: the main text of the whole ``html``, empty for NULL or pages without text.

    Each page is read by itself, so repeated rows get equal texts.  An existing
    column ``text`` is replaced.
    """
    rows = pages.drop("text") if html != "text" else pages
    columns = [name for name in rows.columns if name != html]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(value) if value else "" for value in batch.column(html).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in columns], texts], [*columns, "text"])

    return rows.mapInArrow(extract, rows.select(*columns).schema.add("text", "string"))
