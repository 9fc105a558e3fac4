"""Extracts the main text of web pages by tag-path ratios.

Text is gathered per path of tags from the page's root.  A path's ratios are its mean
text length and its mean punctuation per block of text.  Both are smoothed over paths
that follow each other in the page, then multiplied.  Paths above a threshold are
content: articles have long, punctuated texts on few paths, menus and the like short bare
ones.  Text in links counts only in paragraphs.

An article also has short bare blocks, such as headings, captions and lists.  They are
kept where they lie among the content, follow it in the same element, or head it.  Class
names say that a part is something else only if they say nothing more ("related-posts");
names that merely mention such a part ("share-price") lower the path's score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr img".split())
#: Elements whose text is never part of an article.
APART = frozenset("head title script style noscript template nav footer aside form button select textarea "
                  "iframe object svg canvas dialog menu".split())
#: Words of a class, id or role that mark such parts.
APART_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disqus footer form masthead menu modal nav "
    "navbar navigation newsletter notice notices popup promo related search share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split())
#: Words that tell nothing about the text beside them.
LAYOUT_NAMES = frozenset(
    "area articles bar block body bottom box button buttons center col column container content footer header "
    "icons inner item items left link links list main middle outer page panel posts primary reader right row "
    "secondary section signup site slot stories thread top unit user wrap wrapper".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements for running text: links count here, and a mention of another part doesn't.
PROSE = HEADINGS | frozenset("p blockquote pre figcaption".split())
LISTED = frozenset("li dt dd td th".split())
#: Elements that may hold several blocks of an article.
CONTAINERS = frozenset("html body div main article section center table tbody tr td".split())
WHOLE_PAGE = frozenset("html body main".split())
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
#: An open paragraph ends where one of these begins.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header "
                           "hr main nav ol p pre section table ul".split())
#: These end an open element of the kinds given, within the same list or table.
ENDS_ITEM = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
             "tr": ("tr",), "option": ("option",)}
LISTS = frozenset("ul ol menu dl table select".split())
#: Share of the best path's score from which on a path is content.
THRESHOLD = 0.1
#: What is left of a path's score below an element whose name mentions another part.
DOUBT = 0.3


def named_apart(attributes: list[tuple[str, str | None]]) -> tuple[bool, bool]:
    """Whether an element's names mark it as no article, and whether they mention such a part."""
    marked = mentioned = False
    for name in " ".join(value or "" for key, value in attributes if key in ("class", "id", "role")).lower().split():
        words = [word for word in re.split(r"[^a-z]+", name) if len(word) > 1]
        if APART_NAMES.intersection(words) and words[0] not in ("no", "has", "with"):
            mentioned = True
            marked |= all(word in APART_NAMES or word in LAYOUT_NAMES for word in words)
    return marked, mentioned


@dataclass(frozen=True)
class Element:
    """An open element, with what holds for the text in it."""

    tag: str
    path: int
    holder: int = 0  # the innermost container below the whole page
    article: int = 0
    apart: bool = False
    linked: bool = False


@dataclass
class Block:
    path: int
    holder: int
    article: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0


class Page(HTMLParser):
    """The blocks of text in a page and the tag paths they lie on."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", 0)]
        self.counts: Counter[str] = Counter()
        self.leaves, self.doubts = [""], [False]  # of each path
        self.paths: dict[tuple[int, str, bool], int] = {}
        self.blocks: list[Block] = []
        self.elements, self.begins = 0, True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.begins |= tag not in INLINE
        if tag in VOID:
            return
        if tag in ENDS_PARAGRAPH and self.counts["p"]:
            self.handle_endtag("p")
        if any(self.counts[item] for item in ENDS_ITEM.get(tag, ())):
            self._end_item(ENDS_ITEM[tag])
        self.elements += 1
        outer = self.open[-1]
        marked, mentioned = (False, False) if tag in WHOLE_PAGE else named_apart(attributes)
        apart = outer.apart or marked or tag in APART or tag == "header" and not outer.article
        path = outer.path
        if tag not in INLINE:
            key = (path, tag, self.doubts[path] or mentioned and tag not in PROSE and tag != "article")
            path = self.paths.setdefault(key, len(self.leaves))
            if path == len(self.leaves):
                self.leaves.append(tag)
                self.doubts.append(key[2])
        self.open.append(Element(
            tag, path, self.elements if tag in CONTAINERS - WHOLE_PAGE else outer.holder,
            self.elements if tag == "article" else outer.article, apart, outer.linked or tag == "a"))
        self.counts[tag] += 1

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def _end(self, at: int) -> None:
        self.counts.subtract(element.tag for element in self.open[at:])
        del self.open[at:]

    def _end_item(self, items: tuple[str, ...]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in items:
                return self._end(at)
            if self.open[at].tag in LISTS:
                return None

    def handle_endtag(self, tag: str) -> None:
        self.begins |= tag not in INLINE
        if not self.counts[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                return self._end(at)
            if self.open[at].tag in CONTAINERS and tag in INLINE | {"p"}:
                return None

    def handle_data(self, data: str) -> None:
        inside = self.open[-1]
        if inside.apart:
            return
        if self.begins:
            self.blocks.append(Block(inside.path, inside.holder, inside.article))
            self.begins = False
        self.blocks[-1].parts.append(data)
        if inside.linked and self.leaves[inside.path] not in PROSE:
            self.blocks[-1].linked += len(data.strip())


def path_scores(page: Page, texts: list[tuple[Block, str]]) -> tuple[dict[int, float], set[int]]:
    """Smoothed and fused length and punctuation ratios of every tag path with text, and
    the paths that are mostly links."""
    sums: dict[int, list[int]] = {}
    for block, text in texts:
        ratios = sums.setdefault(block.path, [0, 0, 0, 0])
        ratios[0] += max(0, len(text) - block.linked)
        ratios[1] += len(PUNCTUATION.findall(text))
        ratios[2] += 1
        ratios[3] += block.linked
    lengths, marks, counts, linked = np.array(list(sums.values()), dtype=float).T
    kernel = np.array([0.1, 0.8, 0.1])

    def smooth(ratio: np.ndarray) -> np.ndarray:
        return np.convolve(np.pad(ratio, 1, mode="edge"), kernel, mode="valid")

    doubt = np.where([page.doubts[path] for path in sums], DOUBT, 1.0)
    scores = smooth(lengths / counts) * (1 + smooth(marks / counts)) * doubt
    return dict(zip(sums, scores.tolist())), {path for path, links in zip(sums, linked > lengths) if links}


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by one space; "" if there is none."""
    page = Page(html or "")
    texts = [(block, text) for block in page.blocks if (text := " ".join("".join(block.parts).split()))]
    if not texts:
        return ""
    scores, links = path_scores(page, texts)
    cut = THRESHOLD * max(scores.values())
    content = [scores[block.path] >= cut for block, _ in texts]
    plain = [block.path not in links and not page.doubts[block.path] for block, _ in texts]
    first, last = content.index(True), len(content) - 1 - content[::-1].index(True)
    holders = {block.holder for (block, _), chosen in zip(texts, content) if chosen} - {0}
    articles = {block.article for (block, _), chosen in zip(texts, content) if chosen} - {0}
    kept = [chosen or fits and (first < at < last or at > last and block.holder in holders or block.article in articles)
            for at, ((block, _), chosen, fits) in enumerate(zip(texts, content, plain))]
    # The headings right before the text, with what stands between, such as its author.
    leaves = [page.leaves[block.path] for block, _ in texts]
    begin = at = kept.index(True)
    while at and leaves[begin] != "h1" and plain[at - 1] and leaves[at - 1] not in LISTED:
        at -= 1
        if leaves[at] in HEADINGS:
            begin = at
        elif leaves[begin] in HEADINGS:
            break
    return " ".join(text for at, (_, text) in enumerate(texts) if kept[at] or at >= begin and at < first and plain[at])


@F.arrow_udf(StringType())
def _extract(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in pages:
        yield pa.array([main_text(page.as_py()) for page in batch], pa.string())


def extract_main_text(html: Column) -> Column:
    """The main text of each page; null and empty pages give an empty text."""
    return _extract(html)
