"""Main text of web pages, found by a vote of each host's pages.

Each page scores its containers and votes for the one that holds most of its
running text, named by its path of tags and first classes with numbers
generalised. The path with the most text behind it wins its host, and every page
is then extracted at its host's path; a page without it uses its own container.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowaudit.llm.storage import saved, unused

#: Share of the page's running text that a container must hold to be voted for.
MIN_SHARE = 0.5

_RAW = ("script", "style", "noscript", "template", "textarea", "title", "svg", "iframe")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_BOILERPLATE_TAGS = frozenset("nav footer aside form button select menu dialog head".split())
_BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
#: Names of classes and ids that mark reader comments, and others that mark what is not the article.
_COMMENTS = frozenset("comment comments disqus reply replies responses".split())
_BOILERPLATE_NAMES = _COMMENTS | frozenset(
    "ad ads adbox advert adverts advertisement banner breadcrumb breadcrumbs consent cookie cookies disclaimer footer"
    " gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination pager popup promo promoted promotion"
    " recommended related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside them in a name. With any other word, as in ``has-sidebar``, it says something else.
_PLACES = frozenset(
    "area bar block bottom box container first global header inner item items label last left link links list local main mobile outer page"
    " primary right secondary section site slot thread top unit wrap wrapper".split()
)
#: Tags whose start ends an open paragraph.
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
#: Elements inside which a paragraph outside them stays open.
_KEEPS_PARAGRAPH = (_ENDS_PARAGRAPH - {"p"}) | {"td", "th", "button"}
#: For tags that may stay unclosed: which open ones their next start closes, and what keeps it from doing so.
_CLOSES_LIKE = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{'|'.join(_RAW)})\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*+>"
    r"""|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/><]*+)(?P<attributes>(?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+|[^<>]*+)>""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Za-z]+")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)


class Element:
    """An open tag. ``skipped``: no part of the article; ``named``: so its name says; ``under``: or that of one around it."""

    __slots__ = ("tag", "label", "parent", "depth", "skipped", "named", "under", "block", "article", "inside", "held")

    def __init__(self, tag: str, parent: Element | None = None):
        self.tag = self.label = tag
        self.parent = parent
        self.depth = parent.depth + 1 if parent else 0
        self.skipped = parent.skipped if parent else False
        self.named = False
        self.under = parent.under if parent else False
        self.block = tag not in _INLINE
        self.article = tag in ("article", "main") or (parent.article if parent else False)
        self.inside = self.held = 0


def _marks_boilerplate(name: str) -> bool:
    words = set(_WORDS.findall(name))
    return not words.isdisjoint(_BOILERPLATE_NAMES) and words <= _BOILERPLATE_NAMES | _PLACES


def _opened(tag: str, attributes: str, parent: Element) -> Element:
    element = Element(tag, parent)
    element.skipped |= tag in _BOILERPLATE_TAGS or (tag == "header" and not parent.article)
    if attributes and tag not in ("html", "body"):
        for name, *values in _NAMES.findall(attributes):
            value = "".join(values).lower()
            if name.lower() == "role":
                element.skipped |= value.strip() in _BOILERPLATE_ROLES
                continue
            marks = [part for part in value.split() if _marks_boilerplate(part)]
            element.named |= bool(marks)
            element.under |= bool(marks)
            element.skipped |= any(not _COMMENTS.isdisjoint(_WORDS.findall(part)) for part in marks)
            if name.lower() == "class" and value.split():
                first = "".join(values).split()[0].replace("/", ":")
                element.label = f"{tag}.{re.sub('[0-9]+', '#', first)}"
        element.skipped |= _HIDDEN.search(attributes) is not None
    return element


class _Open:
    """The elements open at a place of the page, with the places of each tag among them."""

    def __init__(self) -> None:
        self.stack = [Element("")]
        self.places: dict[str, list[int]] = {}

    def push(self, element: Element) -> None:
        self.places.setdefault(element.tag, []).append(len(self.stack))
        self.stack.append(element)

    def _last(self, tags: Iterable[str]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def close(self, tags: Iterable[str], barriers: Iterable[str]) -> None:
        """Close the innermost of ``tags`` and all inside it, unless a barrier lies in between."""
        place = self._last(tags)
        if place and place >= self._last(barriers):
            while len(self.stack) > place:
                self.places[self.stack.pop().tag].pop()


class Page:
    """The elements of a page, outer ones first, and its text in ``pieces`` with the element that holds each.

    None in place of text tells where a block starts or ends. Unclosed and misnested
    tags are read the way browsers do: a paragraph ends where a block starts, and an
    end tag without a start counts for nothing. The time is linear in the page's length.
    """

    def __init__(self, page: str):
        open_, done = _Open(), 0
        self.elements = list(open_.stack)
        self.pieces: list[tuple[Element, str | None]] = []
        for markup in _MARKUP.finditer(page):
            if markup.start() > done:
                self.pieces.append((open_.stack[-1], page[done : markup.start()]))
            done = markup.end()
            tag = (markup["tag"] or "").lower()
            if not tag:
                continue
            if tag not in _INLINE:
                self.pieces.append((open_.stack[-1], None))
            elif tag == "br":
                self.pieces.append((open_.stack[-1], " "))
            if markup["close"]:
                open_.close((tag,), () if tag not in _INLINE else _ENDS_PARAGRAPH)
            elif tag not in _VOID:
                if tag in _ENDS_PARAGRAPH:
                    open_.close(("p",), _KEEPS_PARAGRAPH)
                elif tag in _CLOSES_LIKE:
                    open_.close(*_CLOSES_LIKE[tag])
                open_.push(_opened(tag, markup["attributes"], open_.stack[-1]))
                self.elements.append(open_.stack[-1])
        if done < len(page):
            self.pieces.append((open_.stack[-1], page[done:]))
        total = self._weigh()
        marked = any(e.tag in ("article", "main") and e.inside and not e.under for e in self.elements)
        for element in self.elements:
            # Whatever its name says, an element with most of the running text holds the article, unless that is marked elsewhere.
            element.skipped |= element.named and (marked or element.inside < MIN_SHARE * total)
            element.skipped |= element.parent is not None and element.parent.skipped
        self.total = self._weigh()

    def _weigh(self) -> int:
        """Count the running text inside each element; links do not count."""
        for element in self.elements:
            element.inside = 0
        for element, text in self.pieces:
            if text and not element.skipped and element.tag != "a":
                element.inside += len(text.strip())
        for element in reversed(self.elements):
            if element.parent:
                element.parent.inside += element.inside
        return self.elements[0].inside

    def best_container(self) -> str:
        """Path of the container that holds the article, empty if there is no running text.

        The deepest container with enough of the running text leads to it. Inside an
        article or main element that element wins, and elsewhere the closest one around
        it with all running text, so that an article in several sections is taken whole.
        """
        if not self.total:
            return ""
        holders = (e for e in self.elements if e.block and e.inside >= MIN_SHARE * self.total and e.tag not in ("p", "h1", "h2", "h3", "li"))
        best = above = max(holders, key=lambda e: e.depth)
        while above:
            if above.tag in ("article", "main"):
                best = above
            above = above.parent
        while not best.article and best.inside < self.total:
            best = best.parent
        labels = []
        while best:
            labels.append(best.label)
            best = best.parent
        return "/".join(reversed(labels))

    def text_at(self, path: str) -> str:
        """Text of every container at ``path``, a line for each block, white space inside it made single."""
        labels = path.split("/")
        for element in self.elements:
            # How many labels from the start of the path lead here; all of them also inside the container.
            above = element.parent.held if element.parent else 0
            here = above == element.depth and above < len(labels) and labels[above] == element.label
            element.held = above if above == len(labels) else above + 1 if here else -1
        lines: list[str] = []
        block: list[str] = []
        for element, text in self.pieces:
            if text is None:
                lines.append("".join(block))
                block = []
            elif not element.skipped and element.held == len(labels):
                block.append(text)
        lines.append("".join(block))
        return "\n".join(line for text in lines if (line := " ".join(html.unescape(text).split())))


def extract(page: str | None, path: str | None) -> str:
    """The text at the host's path, or else at the page's own best container."""
    if not page:
        return ""
    read = Page(page)
    return (path and read.text_at(path)) or read.text_at(read.best_container())


@F.pandas_udf(T.StructType().add("path", "string").add("size", "long"))
def _vote(pages: pd.Series) -> pd.DataFrame:
    read = (Page(page or "") for page in pages)
    return pd.DataFrame([(page.best_container(), page.total) for page in read], columns=["path", "size"])


@F.pandas_udf(T.StringType())
def _extract(pages: pd.Series, paths: pd.Series) -> pd.Series:
    return pd.Series([extract(page, path) for page, path in zip(pages, paths)], dtype=object)


def host_of(url: str | Column) -> Column:
    """Lower-case host of a URL; empty where there is none."""
    url = F.col(url) if isinstance(url, str) else url
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def winning_paths(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """For each ``host`` the ``path`` with most running text behind it; ties go to the first path in order."""
    votes = pages.select(host_of(url).alias("host"), _vote(page).alias("vote")).where("vote.size > 0")
    totals = votes.groupBy("host", "vote.path").agg(F.sum("vote.size").alias("size"))
    return totals.groupBy("host").agg(F.min_by("path", F.struct(-F.col("size"), "path")).alias("path"))


def main_text(pages: DataFrame, url: str = "url", page: str = "html", output: str = "text") -> DataFrame:
    """``pages`` with the article's text in a new column; empty for null and textless pages.

    The winners are few and small against the pages, so Spark sends them to the
    pages while they are, and joins by host when they are not.
    """
    host, path = unused("_host", pages), unused("_path", pages)
    winners = saved(winning_paths(pages, url, page), "host-paths").toDF(host, path)
    joined = pages.join(winners, host_of(pages[url]) == winners[host], "left")
    return joined.withColumn(output, _extract(joined[page], path)).drop(host, path)
