"""Extracts the main text of web pages: the article without menus, adverts and other surroundings.

Each word of a page scores one point and each tag costs up to one. What a kind of tag costs is learned
from pages that mark their article themselves: the share of its kind that lies outside of articles.
A linear scan finds the run of text of the largest sum, which is the article. Text of elements that
never hold a part of an article, such as forms, adverts and readers' comments, doesn't count and is
left out, also inside the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that are part of a line; all others begin and end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math meter nobr "
    "output picture q rb rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split())
# Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text isn't shown, or isn't part of an article by what they are for.
ASIDE = frozenset(
    "aside audio button canvas datalist dialog footer form iframe menu nav noscript object script select style "
    "svg template textarea title video".split())
# Words in the class, id or role of elements that surround an article.
SURROUNDINGS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr login masthead menu nav navbar navigation newsletter notice "
    "pager pagination popup promo promotion related replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split())
# Elements that an article is in, or begins with.
ARTICLE = frozenset(("article", "main", "h1"))

# Elements whose content is text up to their own end tag, whatever it looks like.
RAW = frozenset("iframe script style textarea title".split())

# A comment, a tag with its attributes, or a declaration. What is never closed runs to the end.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""", re.DOTALL | re.VERBOSE)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OPEN, _CLOSE, _TEXT = range(3)


@dataclass(frozen=True)
class Weights:
    """What a tag of each name costs in words, and words that name an article's surroundings."""

    costs: dict[str, float] = field(default_factory=dict)
    surroundings: frozenset[str] = SURROUNDINGS

    def cost(self, name: str) -> float:
        return self.costs.get(name, 0.5)


class _Element:
    __slots__ = ("name", "words", "aside", "by_word")

    def __init__(self, name: str, words: frozenset[str], aside: bool, by_word: bool):
        self.name, self.words, self.aside, self.by_word = name, words, aside, by_word


class _Page:
    """A page as a sequence of opened and closed elements and texts; missing end tags are made up for."""

    def __init__(self, html: str, surroundings: frozenset[str]):
        self.events: list[tuple[int, object]] = []
        self._surroundings = surroundings
        self._open: list[_Element] = []
        self._names: Counter[str] = Counter()
        at = 0
        while at < len(html):
            tag = _TAG.search(html, at)
            if tag is None:
                break
            self._text(html[at:tag.start()])
            at = tag.end()
            slash, name, attributes = tag.groups()
            if name is None:
                continue
            name = name.lower()
            if slash:
                # The end of a part of a line doesn't end a block that began inside it.
                self._end_nearest(name, lambda e: name in INLINE and e.name not in INLINE)
                continue
            self._start(name, attributes)
            if name in RAW:
                end = re.compile(f"</{name}", re.IGNORECASE).search(html, at)
                at = end.start() if end else len(html)
        self._text(html[at:])
        self._end(0)

    def _text(self, raw: str) -> None:
        if raw:
            self.events.append((_TEXT, unescape(raw)))

    def _end(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._names[element.name] -= 1
            self.events.append((_CLOSE, element))

    def _end_nearest(self, name: str, unless: Callable[[_Element], bool]) -> None:
        """Ends the last opened element of that name and all in it, unless one in between forbids it."""
        if self._names[name]:
            for depth in range(len(self._open) - 1, -1, -1):
                if self._open[depth].name == name:
                    return self._end(depth)
                if unless(self._open[depth]):
                    break
        return None

    def _start(self, name: str, attributes: str) -> None:
        if name not in INLINE:
            self._end_nearest("p", lambda e: e.name not in INLINE)
        if name == "li":
            self._end_nearest("li", lambda e: e.name in ("ul", "ol", "menu"))
        named = " ".join("".join(v) for v in _NAMES.findall(attributes)) if attributes else ""
        words = frozenset(w.lower() for w in _NAME_PARTS.findall(named))
        by_word = name not in ("html", "body") and not words.isdisjoint(self._surroundings)
        header = name == "header" and not (self._names["article"] or self._names["main"])
        element = _Element(name, words, by_word or header or name in ASIDE, by_word)
        if name in ARTICLE and not element.aside:
            # A frame around the article can be named after what else it holds, as in "with-sidebar".
            for outer in self._open:
                if outer.by_word and outer.name not in ASIDE:
                    outer.aside = False
        self.events.append((_OPEN, element))
        if name in EMPTY:
            self.events.append((_CLOSE, element))
        else:
            self._open.append(element)
            self._names[name] += 1


def _blocks(page: _Page, weights: Weights) -> Iterator[tuple[float, float, str]]:
    """Each block's text and score, and the cost of the tags before it."""
    aside, before, inside = 0, 0.0, 0.0
    parts: list[str] = []

    def block() -> Iterator[tuple[float, float, str]]:
        nonlocal before, inside
        words = "".join(parts).split()
        parts.clear()
        if words:
            text = " ".join(words)
            # Some scripts put no spaces between words.
            yield before, max(len(words), len(text) / 10) - inside, text
            before = inside = 0.0
        else:
            before, inside = before + inside, 0.0

    for what, value in page.events:
        if what == _TEXT:
            if not aside:
                parts.append(value)
            continue
        inline = value.name in INLINE
        if not inline:
            yield from block()
        elif value.name == "br":
            parts.append(" ")
        if what == _CLOSE:
            aside -= value.aside
            continue
        if not aside and not value.aside:
            if inline:
                inside += weights.cost(value.name)
            else:
                before += weights.cost(value.name)
        aside += value.aside
    yield from block()


def extract(html: str | None, weights: Weights) -> str:
    """The page's article, one line for each block of text; empty if there is none."""
    best, total, first, found = 0.0, 0.0, 0, (0, 0)
    texts = []
    for i, (before, score, text) in enumerate(_blocks(_Page(html or "", weights.surroundings), weights)):
        texts.append(text)
        if total < before or i == 0:
            total, first = 0.0, i
        else:
            total -= before
        total += score
        if total >= best and total > 0:
            best, found = total, (first, i + 1)
        if total < 0:
            total, first = 0.0, i + 1
    return "\n".join(texts[found[0]:found[1]])


def _tags_seen(html: str) -> Iterator[tuple[str, bool, bool]]:
    """Tag names and words of names of a page that marks one article: whether each lies in the article.

    Of the elements around the article only the outermost count for their words: what they hold may
    well be named as in articles.
    """
    events = _Page(html, SURROUNDINGS).events
    opened = [(i, e) for i, (what, e) in enumerate(events) if what == _OPEN]
    articles = [e for _, e in opened if e.name == "article" and not e.aside]
    if len(articles) != 1:
        return
    closed = {id(e): i for i, (what, e) in enumerate(events) if what == _CLOSE}
    start = next(i for i, e in opened if e is articles[0])
    end, outside_until = closed[id(articles[0])], -1
    for i, e in opened:
        last = closed[id(e)]
        if i <= start and last >= end:
            continue
        inside = start < i < end
        yield e.name, inside, True
        if inside or i > outside_until:
            yield from ((word, inside, False) for word in e.words)
        if not inside:
            outside_until = max(outside_until, last)


def fit(pages: DataFrame, html: str = "html", key: str = "url", most_pages: int = 2_000,
        least_pages: int = 20) -> Weights:
    """Learns the weights from about ``most_pages`` pages, chosen by a hash of ``key``, of those that mark
    their article with an ``article`` element.

    A word in a class, id or role names surroundings if at least ``least_pages`` of these elements are
    around articles and at most one in a hundred inside. Without marked pages, every tag costs half a word.
    """
    marked = pages.where(F.col(html).contains("<article")).select(html, key)
    share = most_pages / max(pages.count(), 1)
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, bool, bool]] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(_tags_seen(text.as_py()))
        names, inside, is_tag = zip(*counts, strict=True) if counts else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(inside, pa.bool_()), pa.array(is_tag, pa.bool_()),
             pa.array(counts.values(), pa.int64())], ["name", "inside", "is_tag", "n"])

    found = marked.where(draw < share).select(html).mapInArrow(seen, "name string, inside boolean, is_tag boolean, n bigint")
    inside = F.coalesce(F.sum(F.when(F.col("inside"), F.col("n"))), F.lit(0))
    rows = found.groupBy("name", "is_tag").agg(inside.alias("inside"), F.sum("n").alias("n")).collect()
    words = {r.name for r in rows if not r.is_tag and r.n - r.inside >= least_pages and 100 * r.inside <= r.n}
    return Weights({r.name: (r.n - r.inside + 0.5) / (r.n + 1) for r in rows if r.is_tag}, SURROUNDINGS | words)


def with_main_text(pages: DataFrame, weights: Weights, html: str = "html") -> DataFrame:
    """Adds ``text``, the article of each page. Character references are decoded, runs of white space
    are one space, and blocks are lines. A null page, and one without an article, gives an empty text.
    A column already named ``text`` is replaced."""
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("string")
    def text_of(column: pa.Array) -> pa.Array:
        return pa.array([extract(page.as_py(), shared.value) for page in column], pa.string())

    return pages.withColumn("text", text_of(F.col(html)))
