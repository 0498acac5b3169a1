"""Main text of web pages, from the density of text among their tags.

The standard library's parser streams tags and text. Block tags cut a page
into lines; each line has a ratio of text (outside links) to tags. Smoothed
over neighbouring lines, high ratios form the content cluster. The article is
the element that holds this cluster together with the titles, leads and short
sections beside it. Its lines are kept, short ones too, except lists of links
with low ratios and parts that are marked as something else.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.text import text_slices

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements that hold the text of one block rather than several blocks.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption td th tr ul ol dl "
                        "tbody thead table".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold headings and running text.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
#: Elements whose text is never part of an article.
OTHER_PARTS = frozenset("head script style noscript template nav footer aside form button select textarea iframe "
                        "object svg dialog menu".split())
#: Words in a class, id or role that mark a part as something other than the article.
OTHER_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice notices popup "
    "promo related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Of these, words for parts whose own articles are not the page's article either.
READER_WORDS = frozenset("comment comments disqus related replies".split())
#: Words with which a name tells what a page has, not what the part is, as in has-sidebar.
STATE_WORDS = frozenset("disabled enabled has no with without".split())
#: Words for the article itself: its header holds the title.
ARTICLE_WORDS = frozenset("article content entry post story".split())
#: Whether a part is other than the article: no, by a name that an article inside overrules, or surely.
ARTICLE, NAMED, OTHER = range(3)
#: Elements that the start of another block or item closes.
CLOSED_BY_SIBLING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}


def named_part(names: list[str]) -> int:
    """What the class names, id and role of an element say about it."""
    found: set[str] = set()
    for name in names:
        words = set(re.split(r"[^a-z]+", name))
        if not words & STATE_WORDS:
            found |= (words & OTHER_WORDS) - ({"header"} if words & ARTICLE_WORDS else set())
    return OTHER if found & READER_WORDS else NAMED if found else ARTICLE


@dataclass
class Line:
    """A run of text without a block tag in it, and the element it stands in."""

    element: int
    other: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    links: int = 0
    tags: int = 1


class LineParser(HTMLParser):
    """Collects the lines of a page. Its block elements are numbered in page
    order: ``names`` and ``parents`` list their names and the elements around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.names, self.parents = ["page"], [0]
        # Open elements: name, the innermost block element up to here, and what the part is.
        self.stack: list[tuple[str, int, int]] = [("page", 0, ARTICLE)]
        self.open: Counter[str] = Counter()
        self.lines = [Line(0, False)]

    def _cut(self) -> None:
        _, element, part = self.stack[-1]
        line = Line(element, part != ARTICLE)
        if self.lines[-1].parts:
            self.lines.append(line)
        else:
            line.tags += self.lines[-1].tags
            line.links += self.lines[-1].links
            self.lines[-1] = line

    def _close(self, names: set[str] | frozenset[str], barrier: frozenset[str] = frozenset()) -> bool:
        if not any(self.open[name] for name in names):
            return False
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth][0] in names:
                self.open.subtract(name for name, _, _ in self.stack[depth:])
                del self.stack[depth:]
                return True
            if self.stack[depth][0] in barrier:
                return False
        return False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.lines[-1].tags += 1
            if tag == "br":
                self.lines[-1].parts.append(" ")
            elif tag == "hr":
                self._cut()
            return
        if tag not in INLINE:
            self._close({"p"}, frozenset({"td", "th", "li", "div", "section", "article", "main", "body"}))
            if tag in CLOSED_BY_SIBLING:
                self._close(CLOSED_BY_SIBLING[tag], frozenset({"ul", "ol", "dl", "table"}))
        names = [part for name, value in attrs if name in ("class", "id", "role") and value for part in value.lower().split()]
        hidden = any(name == "hidden" for name, _ in attrs)
        page_header = tag == "header" and not self.open["article"] and not self.open["main"]
        _, element, around = self.stack[-1]
        if tag in OTHER_PARTS or hidden or page_header:
            other = OTHER
        elif tag in ("html", "body", "article", "main"):
            other = ARTICLE
            around = around if around == OTHER else ARTICLE
        else:
            other = named_part(names)
        if tag not in INLINE:
            self.names.append(tag)
            self.parents.append(element)
            element = len(self.names) - 1
        self.open[tag] += 1
        self.stack.append((tag, element, max(other, around)))
        if tag in INLINE and other == ARTICLE:
            self.lines[-1].tags += 1
        else:
            self._cut()
        self.lines[-1].links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID:
            return
        was_other = self.stack[-1][2]
        self._close({tag}, frozenset() if tag not in INLINE else frozenset({"p", "div", "td", "li"}))
        if tag in INLINE and was_other == self.stack[-1][2]:
            self.lines[-1].tags += 1
        else:
            self._cut()

    def handle_data(self, data: str) -> None:
        self.lines[-1].parts.append(data)
        if self.open["a"]:
            self.lines[-1].linked += len(data.strip())


def smoothed(ratios: list[float], sigma: float) -> list[float]:
    """Gaussian smoothing over neighbouring lines; the weights of each line add up to one."""
    reach = int(3 * sigma + 1)
    kernel = [math.exp(-0.5 * (i / sigma) ** 2) for i in range(-reach, reach + 1)]
    means = []
    for i in range(len(ratios)):
        start = max(0, i - reach)
        near = ratios[start : i + reach + 1]
        weights = kernel[start - i + reach :][: len(near)]
        means.append(sum(map(mul, near, weights)) / sum(weights))
    return means


def content_threshold(ratios: list[float]) -> float:
    """The border between two clusters of ratios (two-means, from their extremes)."""
    low, high = min(ratios), max(ratios)
    while low < high:
        border = (low + high) / 2
        lower = [x for x in ratios if x < border]
        upper = [x for x in ratios if x >= border]
        means = sum(lower) / len(lower), sum(upper) / len(upper)
        if means[0] <= low and means[1] >= high or means == (low, high):
            break
        low, high = means
        if (low + high) / 2 == border:
            break
    return (low + high) / 2


def link_lists(names: list[str], lines: list[tuple[Line, str]], ratios: list[float], border: float) -> set[int]:
    """Positions of the lines in lists of links: neighbouring lines, headings
    aside, that are mostly links, hold at least two and have a mean ratio below
    ``border``. A link between long paragraphs has a higher one and stays."""
    found: set[int] = set()
    linked = [2 * line.linked > len(text) and names[line.element] not in HEADINGS for line, text in lines]
    for is_list, run in groupby(range(len(lines)), linked.__getitem__):
        places = list(run)
        if is_list and sum(max(1, lines[i][0].links) for i in places) > 1 and (
                sum(ratios[i] for i in places) < border * len(places)):
            found.update(places)
    return found


def article_lines(core: int, names: list[str], parents: list[int],
                  lines: list[tuple[Line, str]]) -> list[tuple[Line, str]]:
    """The lines of the whole article, given an element that holds most of it.

    The article is the outermost ``article`` or ``main`` around ``core``,
    without the other articles in it. On a page that marks none it is the
    outermost element with other text beside ``core``, not counting parts that
    are mostly links. Right under the body, where sites put lines of their own,
    only headings and paragraphs count."""
    around = [core]
    while around[-1]:
        around.append(parents[around[-1]])
    around.reverse()
    known = set(around)
    marked = [element for element in around if names[element] in ("article", "main")]
    # For each element: the innermost one that it shares with ``core``, the part
    # of that one which it belongs to, and whether another article holds it.
    shared, part, foreign = [0], [0], [False]
    for element, parent in enumerate(parents[1:], 1):
        shared.append(element if element in known else shared[parent])
        part.append(element if element in known or parent in known else part[parent])
        foreign.append(element not in known and (foreign[parent] or names[element] == "article"))
    if marked:
        # Lines within the innermost article around the core are its own, articles and all.
        inner = max((element for element in marked if names[element] == "article"), default=None)
        return [(line, text) for line, text in lines if shared[line.element] >= marked[0] and (
            inner is None or shared[line.element] >= inner or not foreign[line.element])]
    plain: Counter[int] = Counter()
    counted = set()
    for line, text in lines:
        beside = shared[line.element]
        if beside != core:
            plain[part[line.element]] += len(text) - 2 * line.linked
            if names[beside] not in ("page", "html", "body") or names[line.element] in PROSE:
                counted.add(part[line.element])
    outermost = min((shared[element] for element in counted if plain[element] > 0), default=core)
    return [(line, text) for line, text in lines if shared[line.element] >= outermost]


def main_text(html: str | None, sigma: float = 1.0, share: float = 0.9) -> str:
    """The article of a page: one line per block, in page order. The search
    starts from the innermost element around at least ``share`` of the text in
    the content cluster, and :func:`article_lines` adds what belongs to it. A
    page without text outside menus, notices and the like gives an empty string."""
    parser = LineParser()
    parser.feed(html or "")
    parser.close()
    lines = [(line, " ".join("".join(line.parts).split())) for line in parser.lines if not line.other]
    lines = [(line, text) for line, text in lines if text]
    if not lines:
        return ""
    ratios = smoothed([max(0, len(text) - line.linked) / line.tags for line, text in lines], sigma)
    border = content_threshold(ratios)
    names, parents = parser.names, parser.parents
    held = [0] * len(names)
    for (line, text), ratio in zip(lines, ratios):
        held[line.element] += len(text) if ratio >= border else 0
    # Elements are numbered in page order, so each comes after the one around it.
    filled = {line.element for line, _ in lines}
    outer = set()
    for element in range(len(names) - 1, 0, -1):
        held[parents[element]] += held[element]
        if element in filled or element in outer:
            outer.add(parents[element])
    # A table cell with blocks in it is part of the page's layout; other cells hold data.
    # Of the elements that hold enough, the last is the innermost.
    core = max(element for element, name in enumerate(names) if held[element] >= share * held[0] and (
        name not in TEXT_BLOCKS or name in ("td", "th") and element in outer))
    listed = {id(lines[i][0]) for i in link_lists(names, lines, ratios, border)}
    return "\n".join(text for line, text in article_lines(core, names, parents, lines) if id(line) not in listed)


def extract_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                  html_column: str = "html") -> DataFrame:
    """The main text of every row of ``pages``: id, url, text and n_chars.

    Null html counts as an empty page and gives an empty text; repeated rows
    each get a row, and further columns of ``pages`` are not read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, column=2):
            texts = [main_text(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["id", "url", "text", "n_chars"])

    columns = [F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).cast("string").alias("html")]
    id_kind, url_kind = (pages.schema[c].dataType.simpleString() for c in (id_column, url_column))
    found = pages.select(*columns).mapInArrow(extract, f"id {id_kind}, url {url_kind}, text string, n_chars bigint")
    return found.withColumnsRenamed({"id": id_column, "url": url_column})
