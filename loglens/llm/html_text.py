"""Main text of web pages by composite text density.

A page becomes a tree of elements. An element's density is its characters per
tag, lowered by the share of them that lies in links. The element whose
children's densities have the largest sum holds the article. It grows to its
parent while the parent's other parts are as dense as the page's body. From
there up to the body, single blocks with enough text of their own join it.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import small_batches

_RAW = r"<(script|style|template|noscript|textarea|iframe|svg|title)\b"


def _markup(end: str, attributes: str) -> re.Pattern:
    """A comment, declaration, element without markup in it, or tag, which the characters ``end`` don't lie in."""
    return re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^{end}]*+>|{_RAW}[^{end}]*+>.*?(?:</\1\s*>|\Z)"
                      rf"|<(/?)([a-z][^\s/{end}]*+)({attributes})>|(<)(?=[a-z/!?])", re.IGNORECASE | re.DOTALL)


#: Quoted values may hold ``>``; a quote without a partner is a character like others.
_TOKEN = _markup(">", r"""(?:[^'">]++|"[^"]*+"|'[^']*+'|['"])*+""")
#: After a tag that never ends, tags end before the next ``<``. No part of a page is thus read again for every ``<``.
_SHORT_TOKEN = _markup("<>", "[^<>]*+")
_ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold the article.
ASIDE = frozenset("head nav footer aside form button select dialog menu object audio video canvas".split())
#: Words for page furniture. A class, id or role marks it if it has no other words: "cookie-notice", but not "has-sidebar".
FURNITURE = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo cookie
cookies consent dialog disqus footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted
related replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: A block joins the article if it is as dense as the body, or has this share of the main block's density:
#: on a page without links even equal blocks are less dense than the body around them.
LEAST_DENSITY = 0.25
#: A start tag on the left ends an open element on the right.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_LISTS = frozenset(("ul", "ol", "dl", "table", "body"))


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "article", "main") or not attributes:
        return False
    names = (next(filter(None, m), "") for m in _ATTRIBUTE.findall(attributes))
    return any(FURNITURE.issuperset(filter(None, re.split(r"[^a-z]+", word))) for name in names for word in name.lower().split() if re.search("[a-z]", word))


class _Page:
    """Elements in page order with their text; element 0 is the page itself."""

    def __init__(self, source: str):
        self.parent, self.tag, self.last = [-1], [""], [0]
        self.furniture, self.link, self.main = [False], [False], [False]
        self.texts: list[tuple[int, int, str]] = []  # element, block, text
        self.block = 0
        self.stack = [0]  # open elements
        self.depths: dict[str, list[int]] = {}  # their places in the stack, by tag
        at = 0
        for m in self._tokens(source):
            self._text(source[at:m.start()])
            at = m.end()
            if m[3]:
                self._element(m[3].lower(), bool(m[2]), m[4])
        self._text(source[at:])
        for i in range(len(self.parent) - 1, 0, -1):
            self.last[self.parent[i]] = max(self.last[self.parent[i]], self.last[i])
        # Furniture is left out, unless it is a frame around the article.
        self.aside, holds_main = [False] * len(self.parent), self.main.copy()
        for i in range(len(self.parent) - 1, 0, -1):
            holds_main[self.parent[i]] |= holds_main[i]
        for i in range(1, len(self.parent)):
            up = self.parent[i]
            self.aside[i] = self.aside[up] or self.furniture[i] and (self.main[up] or not holds_main[i])
        self.texts = [t for t in self.texts if not self.aside[t[0]]]

    @staticmethod
    def _tokens(source: str) -> Iterator[re.Match]:
        for m in _TOKEN.finditer(source):
            if m[5]:
                yield from (short for short in _SHORT_TOKEN.finditer(source, m.start()) if not short[5])
                return
            yield m

    def _text(self, raw: str) -> None:
        if raw:
            self.texts.append((self.stack[-1], self.block, html.unescape(raw)))

    def _element(self, tag: str, ends: bool, attributes: str) -> None:
        if tag not in INLINE:
            self.block += 1
        elif tag == "br":
            self._text(" ")
        if ends:
            self._close({tag}, ())
            return
        if tag not in INLINE and self.depths.get("p"):
            self._close({"p"}, ("table", "button", "object"))
        if tag in _ENDS:
            self._close(_ENDS[tag], _LISTS)
        top = self.stack[-1]
        self.parent.append(top)
        self.tag.append(tag)
        self.last.append(len(self.tag) - 1)
        self.main.append(self.main[top] or tag in ("article", "main"))
        self.furniture.append(_is_furniture(tag, attributes, self.main[top]))
        self.link.append(self.link[top] or tag == "a")
        if tag not in VOID and not attributes.endswith("/"):
            self.depths.setdefault(tag, []).append(len(self.stack))
            self.stack.append(len(self.tag) - 1)

    def _close(self, tags: Iterable[str], barriers: Iterable[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``barriers`` is open inside it."""
        found, barrier = (max((self.depths[t][-1] for t in names if self.depths.get(t)), default=0) for names in (tags, barriers))
        if found > barrier:
            for element in self.stack[found:]:
                self.depths[self.tag[element]].pop()
            del self.stack[found:]

    def densities(self) -> list[float]:
        """Composite density of every element: characters per tag, adjusted by the links' share of both."""
        n = len(self.tag)
        chars, link_chars, tags, link_tags = [0] * n, [0] * n, [1] * n, [0] * n
        for element, _, text in self.texts:
            size = len("".join(text.split()))
            chars[element] += size
            link_chars[element] += size * self.link[element]
        for i in range(n - 1, 0, -1):
            up = self.parent[i]
            link_tags[i] += self.link[i]
            if not self.aside[i]:
                for total in (chars, link_chars, tags, link_tags):
                    total[up] += total[i]
        share = link_chars[0] / max(1, chars[0])
        out = []
        for c, lc, t, lt in zip(chars, link_chars, tags, link_tags):
            base = math.log(c / max(1, c - lc) * lc + share * c + math.e)
            out.append(c / t * max(0.0, math.log(max(1, c) / max(1, lc) * t / max(1, lt))) / math.log(base + 1) if c else 0.0)
        return out

    def main_elements(self) -> list[int]:
        """The elements that make up the article; none lies in another."""
        density = self.densities()
        sums = [0.0] * len(density)
        children: list[list[int]] = [[] for _ in density]
        for i in range(1, len(density)):
            if not self.aside[i]:
                sums[self.parent[i]] += density[i]
                children[self.parent[i]].append(i)
        best = max(range(len(sums)), key=lambda i: (sums[i], -i))
        body = self.tag.index("body") if "body" in self.tag else 0
        found, least = [best], min(density[body], LEAST_DENSITY * density[best])
        while best > body:
            up = self.parent[best]
            beside = [i for i in children[up] if i != best and density[i] > 0]
            if self.main[up] or up > body and (not beside or sum(density[i] for i in beside) / len(beside) >= density[body]) and len(found) == 1:
                found = [up]
            else:  # an article in several blocks: those with text like the body's, and their headings
                found += [i for i in beside if not self.furniture[i] and (
                    self.main[i] if self.main[best] else density[i] >= least or self.tag[i] in HEADINGS)]
            best = up
        return found


def main_text(source: str) -> str:
    """The article of an HTML page: its blocks of text, each on one line."""
    page = _Page(source)
    inside = bytearray(len(page.tag))
    for top in page.main_elements():
        inside[top:page.last[top] + 1] = b"\1" * (page.last[top] + 1 - top)
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.texts:
        if inside[element]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(filter(None, lines))


def extract_text(pages: DataFrame, source: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with a column ``text`` in place of its HTML; a null, empty or textless page gives an empty text."""
    small_batches(pages)
    kept = [c for c in pages.columns if c not in (source, text)]
    columns = [F.col(f"`{c}`") for c in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([main_text(s or "") for s in batch.column(source).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), found], [*kept, text])

    return pages.select(*columns, F.col(f"`{source}`")).mapInArrow(run, pages.select(*columns, F.lit("").alias(text)).schema)
