"""Main text of web pages by composite text density.

Every element's density is its characters per tag, lowered by how much of it is
link text.  Article text sits in elements whose children are dense, so the
element with the largest sum of child densities marks the article.  The least
density on its way up to the body gives the threshold that neighbouring
elements must reach to belong to the article too, each judged by itself;
headings before or between them and short paragraphs beside them come along.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, a declaration, a tag with its quoted attributes, or a tag whose quotes never close.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)""",
    re.S,
)
#: Their content is text that no reader sees; it runs to the matching end tag whatever it holds.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div",
    "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
    "hgroup", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody",
    "tfoot", "thead", "tr", "ul",
}
#: What each of these ends when it starts while one of them is open, up to the given containers.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
ASIDE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "svg", "head", "dialog", "object", "audio", "video", "canvas", "menu"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "menubar", "alertdialog"}

def _named(words: str) -> re.Pattern:
    """Finds one of ``words`` in a class or id, unless the name only tells of it, as ``with-sidebar`` does."""
    return re.compile(rf"(?:^|[\s_-])(?<!\bwith[_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwithout[_-])(?:{words})(?:$|[\s_-])", re.I)


#: Names of what is never part of an article.
ASIDE_NAMES = _named(
    "ads?|adverts?|advertisements?|adsense|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|gdpr|modal|newsletter|"
    "overlay|pagination|pager|popup|related|replies|respond|skip|sponsor|sponsored"
)
#: Names of what surrounds an article, which pages also give to wrappers around it and to its own head.
FRAME_NAMES = _named(
    "banners?|footer|header|login|masthead|menus?|nav|navbar|navigation|notices?|notification|promo|promotion|share|sharing|"
    "sidebars?|signup|social|subscribe|toolbar|widgets?"
)
#: A neighbour of the article belongs to it if it is at least so dense, as a share of the least dense element around it.
NEIGHBOUR_SHARE = 0.5
#: Text of which a larger share is links is a list of links.
LINK_SHARE = 1 / 3
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
ARTICLES = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup"}


ASIDE, FRAME = 1, 2


def _role(tag: str, attributes: str, in_article: bool) -> int:
    """``ASIDE`` for an element that is left out, ``FRAME`` for one that may be, 0 for any other."""
    if tag in ASIDE_TAGS or tag == "header" and not in_article:
        return ASIDE
    if tag in ("body", "html") or not attributes or attributes.isspace():
        return 0
    role = 0
    for name, a, b, c in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), a or b or c
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return ASIDE
        if name == "role" and value.lower() in ASIDE_ROLES:
            return ASIDE
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
            return ASIDE
        if name in ("class", "id") and tag not in ARTICLES | {"a", "p"}:
            if ASIDE_NAMES.search(value):
                return ASIDE
            if FRAME_NAMES.search(value):
                role = FRAME
        if name in ("class", "id") and tag in ("article", "p") and re.search(r"\b(?:comments?|advert\w*|ad|cookies?|notice|sponsored)\b", value, re.I):
            return ASIDE
    return role


class _Page:
    """Elements of one page in document order, with the counts that densities need."""

    def __init__(self, source: str):
        self.tags, self.parents, self.ends = ["html"], [-1], [0]
        # of each element alone while reading, then with all it holds
        self.chars, self.inner, self.link_chars, self.link_tags, self.titles = [0], [1], [0], [0], [0]
        self.frames: list[int] = []
        self.blocks: list[tuple[int, str]] = []
        self.open = [0]
        self.n_open = Counter({"html": 1})
        self.aside_at = 0  # length of the stack inside the outermost element that is left out
        self.articles = self.links = 0
        self.pending: list[str] = []
        self._read(source)
        while self.open:
            self._close()
        self._leave_out_frames()

    def _counts(self) -> tuple[list[int], ...]:
        return self.chars, self.inner, self.link_chars, self.link_tags, self.titles

    def _leave_out_frames(self) -> None:
        """Leave out elements named like a frame, but for those that hold the page's title or most of its text."""
        alone = [list(counts) for counts in self._counts()]
        self._add_up()
        plain = [a - b for a, b in zip(self.chars, self.link_chars, strict=True)]
        out, until = bytearray(len(self.tags)), 0
        for node in self.frames:
            if node >= until and not self.titles[node] and 2 * plain[node] <= plain[0]:
                until = self.ends[node]
                out[node:until] = b"\1" * (until - node)
        if until:
            self.chars, self.inner, self.link_chars, self.link_tags, self.titles = (
                [0 if gone else n for n, gone in zip(counts, out, strict=True)] for counts in alone
            )
            self._add_up()
            self.blocks = [(node, text) for node, text in self.blocks if not out[node]]

    def _add_up(self) -> None:
        for counts in self._counts():
            for node in range(len(counts) - 1, 0, -1):
                counts[self.parents[node]] += counts[node]

    def _read(self, source: str) -> None:
        at, size = 0, len(source)
        while at < size:
            found = MARKUP.search(source, at)
            stop = found.start() if found else size
            if stop > at and not self.aside_at:
                self._text(source[at:stop])
            if not found:
                break
            at = found.end()
            tag = found[2] or found[5]
            if not tag:
                continue
            tag = tag.lower()
            if found[1] or found[4]:
                self._end(tag)
                continue
            if tag in RAW:
                closing = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(source, at)
                at = closing.end() if closing else size
                continue
            self._start(tag, found[3] or found[6] or "")

    def _text(self, text: str) -> None:
        self.pending.append(text)
        n = len(text.strip())
        if n:
            self.chars[self.open[-1]] += n
            if self.links:
                self.link_chars[self.open[-1]] += n

    def _flush(self) -> None:
        if self.pending:
            text = " ".join(html.unescape("".join(self.pending)).split())
            if text:
                self.blocks.append((self.open[-1], text))
            self.pending = []

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "body") and len(self.tags) > 1 and tag in self.tags[:3]:
            return
        if tag in BLOCKS:
            self._end_open({"p"}, BLOCKS - {"p"})
        if tag in ENDS:
            self._end_open(*ENDS[tag])
        if not self.aside_at:
            if tag in BLOCKS:
                self._flush()
            elif tag in ("br", "td", "th", "img"):
                self.pending.append(" ")
        if tag in VOID:
            return
        node = len(self.tags)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.ends.append(node)
        for counts in (self.chars, self.link_chars):
            counts.append(0)
        role = ASIDE if self.aside_at else _role(tag, attributes, self.articles > 0)
        self.inner.append(int(role != ASIDE))
        self.link_tags.append(int(role != ASIDE and tag == "a"))
        self.titles.append(int(role != ASIDE and tag == "h1"))
        self.open.append(node)
        self.n_open[tag] += 1
        self.links += tag == "a"
        if role == FRAME:
            self.frames.append(node)
        if role == ASIDE and not self.aside_at:
            if tag not in BLOCKS:
                self.pending.append(" ")
            else:
                self._flush()
            self.aside_at = len(self.open)
        self.articles += tag in ARTICLES

    def _end_open(self, tags: set[str], within: set[str]) -> None:
        if not any(self.n_open[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[i]]
            if tag in tags:
                while len(self.open) > i:
                    self._close()
                return
            if tag in within:
                return

    def _end(self, tag: str) -> None:
        if tag in ("html", "body") or not self.n_open[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[i]] == tag:
                while len(self.open) > i:
                    self._close()
                return

    def _close(self) -> None:
        if not self.aside_at and self.tags[self.open[-1]] in BLOCKS:
            self._flush()
        node = self.open.pop()
        if self.aside_at > len(self.open):
            self.aside_at = 0
        tag = self.tags[node]
        self.n_open[tag] -= 1
        self.links -= tag == "a"
        self.articles -= tag in ARTICLES
        self.ends[node] = len(self.tags)

    def density(self, node: int) -> float:
        return self._density(self.chars[node], self.inner[node], self.link_chars[node], self.link_tags[node])

    def _density(self, chars: int, tags: int, linked: int, links: int) -> float:
        """Characters per tag, weighted by a logarithm that falls as links take over."""
        if not chars:
            return 0.0
        body_share = self.link_chars[0] / max(1, self.chars[0])
        base = math.log(chars / max(1, chars - linked) * linked + body_share * chars + math.e)
        return chars / tags * math.log(chars / max(1, linked) * tags / max(1, links) + 1) / math.log(base + 1)

    def _children(self, parent: int) -> list[int]:
        """The elements with text right inside ``parent``."""
        found, i = [], parent + 1
        while i < self.ends[parent]:
            if self.chars[i]:
                found.append(i)
            i = self.ends[i]
        return found

    def article(self) -> bytearray:
        """For each element, whether the text blocks right inside it belong to the main text."""
        kept = bytearray(len(self.tags))

        def keep(node: int) -> None:
            kept[node : self.ends[node]] = b"\1" * (self.ends[node] - node)

        if not self.chars[0]:
            return kept
        dense = [self.density(i) for i in range(len(self.tags))]
        sums = [0.0] * len(dense)
        for node in range(1, len(dense)):
            sums[self.parents[node]] += dense[node]
        best = max(range(len(dense)), key=lambda i: (sums[i], -i))
        way = [best]
        while self.parents[way[-1]] >= 0:
            way.append(self.parents[way[-1]])
        named = [i for i in way if self.tags[i] in ARTICLES]
        if named:
            keep(named[-1] if self.tags[named[-1]] == "article" or len(named) == 1 else named[-2])
            return kept
        threshold = NEIGHBOUR_SHARE * min(dense[i] for i in way)
        with_blocks = {node for node, _ in self.blocks}
        for node in range(len(dense) - 1, 0, -1):
            if node in with_blocks:
                with_blocks.add(self.parents[node])
        keep(best)
        whole = True
        for node, parent in zip(way, way[1:], strict=False):
            children = self._children(parent)
            # below the body, a short neighbour is a short paragraph unless links fill it
            links = 0 if self.tags[parent] in ("html", "body") else LINK_SHARE
            belongs = {i for i in children if dense[i] >= threshold or self.link_chars[i] < links * self.chars[i]}
            whole = whole and len(belongs | {node}) == len(children)
            if whole:
                keep(parent)
                continue
            # text between the elements, with its links and emphasis, is judged like an element
            apart = [i for i in children if i in with_blocks or i == node]
            counts = (self.chars, self.inner, self.link_chars, self.link_tags)
            kept[parent] = self._density(*(c[parent] - sum(c[i] for i in apart) for c in counts)) >= threshold
            good = [i for i in apart if i != node and i in belongs]
            last = max([node, *good])
            for i in [*good, *(i for i in apart if i < last and self.tags[i] in HEADINGS)]:
                keep(i)
        return kept

    def main_text(self) -> str:
        kept = self.article()
        return "\n\n".join(text for node, text in self.blocks if kept[node])


def main_text(source: str) -> str:
    """The article of one page: blocks of text joined by an empty line."""
    return _Page(source).main_text()


def extract(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with a column ``text``: each page's main text.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out; character references are decoded and
    white space within a block becomes one space.  A NULL or empty page, or one
    without text, gives an empty string.  All other columns are kept; a column
    already named ``text`` is replaced.
    """

    @F.arrow_udf("string")
    def texts(sources: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py() or "") for x in sources], pa.string())

    return pages.withColumn("text", texts(F.col(html_column).cast("string")))
