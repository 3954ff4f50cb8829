"""Main text of web pages, with the pages of a host deciding together where it lies.

One page may mislead: a short article below long comments looks like an aside.  So each page
only votes for the container that holds most of its running text, named by the path of tags and
classes that leads there (digits in class names count as equal).  The votes of a host's pages
are counted, and the text of every page is then taken from the winning paths.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.texts import broadcast_if_small, send_few_rows, slices, text_of
from encore.session import materialize

# Share of its text that a container must hold to be preferred to the one around it.
MOST = 0.75
# Share of its host's votes that a path needs to be used for other pages.
WINNING = 0.2
# Hosts whose paths every worker gets (about 100 MB at most); more are joined by a shuffle.
BROADCAST_HOSTS = 200_000

# Elements that never hold text of the page, or whose content isn't markup.
_RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "noembed",
        "noframes", "xmp"}
# Elements without an end tag.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
         "source", "track", "wbr"}
# Elements that don't interrupt a line of text.
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn",
           "em", "font", "i", "ins", "kbd", "label", "mark", "meter", "output", "q", "ruby", "s",
           "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
           "img", "wbr", "picture", "source"}
# Elements around the main text.
_FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg",
              "object", "audio", "video", "canvas", "head"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog",
          "alertdialog", "alert", "menu", "menubar", "toolbar"}
# Words that begin or end the class or id of such elements.
_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored",
          "promo", "promotion", "banner", "cookie", "cookies", "consent", "gdpr", "notice",
          "popup", "modal", "overlay", "newsletter", "subscribe", "subscription", "signup",
          "login", "comment", "comments", "disqus", "respond", "replies", "sidebar", "widget",
          "widgets", "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs",
          "pagination", "pager", "toolbar", "masthead", "footer", "share", "sharing", "social",
          "related", "recommended", "taboola", "outbrain"}
_LAYOUT = {"has", "no", "with", "without", "is", "not"}
# Start tags that end open elements; all blocks end a paragraph.
_ENDS = {"li": ["li"], "dt": ["dt", "dd"], "dd": ["dt", "dd"], "option": ["option"],
         "td": ["td", "th"], "th": ["td", "th"], "tr": ["td", "th", "tr"],
         "tbody": ["td", "th", "tr", "thead", "tbody"], "tfoot": ["td", "th", "tr", "tbody"]}
# Items of lists and parts of tables end only within the list or table that they are in, and
# nothing in a cell ends what is around it.
_ITEMS, _PARTS = {"li", "dt", "dd", "option"}, {"tr", "td", "th", "thead", "tbody", "tfoot"}
_SCOPES = {"ul": (0,), "ol": (0,), "menu": (0,), "dl": (0,), "select": (0,), "table": (1,),
           "td": (0, 2), "th": (0, 2)}
# What may be the container of a page's text.
_CONTAINERS = {"article", "main", "section", "div", "td", "center", "table", "tr", "tbody",
               "blockquote", "span", "details"}

_NAME = re.compile(r"/?[a-zA-Z][^\s/>]*")
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""")
_QUOTE = re.compile(r"""=\s*(["'])""")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DIGITS = re.compile(r"\d+")


def tokens(html: str) -> Iterator[tuple[str, str]]:
    """(tag, rest of the tag) and ("", text) in page order; end tags begin with a slash.

    Each part of the page is looked at a bounded number of times, however broken it is.
    """
    at, size, missing = 0, len(html), set()

    def find(what: str, start: int) -> int:
        # What isn't found once isn't there later on either.
        place = -1 if what in missing else html.find(what, start)
        if place < 0:
            missing.add(what)
        return place

    while at < size:
        mark = html.find("<", at)
        if mark < 0:
            mark = size
        if mark > at:
            yield "", html[at:mark]
        if mark == size:
            return
        name = _NAME.match(html, mark + 1)
        if name is None:
            if html.startswith("<!--", mark):
                end = find("-->", mark + 4)
                at = end + 3 if end >= 0 else size
            elif html.startswith(("<!", "<?", "</"), mark):
                end = find(">", mark)
                at = end + 1 if end >= 0 else size
            else:
                yield "", "<"
                at = mark + 1
            continue
        end = _tag_end(html, name.end(), find)
        tag = name[0].lower()
        yield tag, html[name.end():end]
        at = end + 1
        if tag in _RAW:
            close = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)
            found = None if tag in missing else close.search(html, at)
            if found is None:
                missing.add(tag)
            else:
                at = found.start()


def _tag_end(html: str, start: int, find) -> int:
    """Where the tag ends whose name ends at ``start``: the next > outside quotes."""
    end = find(">", start)
    if end < 0:
        return len(html)
    at = start
    while True:
        value = _QUOTE.search(html, at, end) if at < end else None
        if value is None:
            return end
        close = find(value[1], value.end())
        if close < 0:
            return end
        at = close + 1
        if close > end:
            end = find(">", close)
            if end < 0:
                return len(html)


def is_furniture(tag: str, attributes: dict[str, str]) -> bool:
    """Whether an element belongs to what surrounds the main text."""
    if tag in _FURNITURE or tag in _RAW:
        return True
    if tag in ("html", "body", "main"):
        return False
    if ("hidden" in attributes or attributes.get("role", "").lower() in _ROLES
            or attributes.get("aria-hidden", "").lower() == "true"
            or "display:none" in attributes.get("style", "").replace(" ", "").lower()):
        return True
    for name in (attributes.get("class", "") + " " + attributes.get("id", "")).split():
        words = [w.lower() for w in _WORDS.findall(name)]
        if words and words[0] not in _LAYOUT and (words[0] in _NAMES or words[-1] in _NAMES):
            return True
    return False


def described(tag: str, rest: str) -> tuple[bool, bool, str]:
    """Whether a start tag opens furniture or a header, and its step of the path: the tag with
    its classes, their parts with digits written as #."""
    attributes = {m[1].lower(): unescape(m[2] or m[3] or m[4] or "")
                  for m in _ATTRIBUTE.finditer(rest)} if rest else {}
    classes = attributes.get("class", "").split()
    names = {re.sub(r"[^\W\d_]*\d[^\W_]*", "#", re.sub(r"[^\w-]", "_", n)) for n in classes}
    header = tag == "header" or any(
        n.lower().endswith("header") for n in [*classes, attributes.get("id", "")])
    return is_furniture(tag, attributes), header, ".".join([tag, *sorted(names)])


class Tags(dict):
    """``described`` for start tags seen before: most of a site's tags are alike."""

    def __missing__(self, tag: tuple[str, str]) -> tuple[bool, bool, str]:
        found = described(*tag)
        if len(self) < 2_000 and len(tag[1]) < 200:
            self[tag] = found
        return found


class Element:
    """A block of the page: where its text begins and ends, and how much of it runs freely."""

    __slots__ = ("tag", "step", "parent", "hidden", "header", "heading", "linked", "size",
                 "titles", "heavy", "first", "last", "place", "outer")

    def __init__(self, tag: str, step: str, parent: "Element | None", first: int) -> None:
        self.tag, self.step, self.parent, self.first, self.last = tag, step, parent, first, first
        self.hidden = self.header = self.heading = self.linked = False
        if parent is not None:
            self.hidden, self.header, self.heading = parent.hidden, parent.header, parent.heading
        self.size = self.titles = 0
        self.heavy = self.place = None
        self.outer: list[tuple[int, Counter]] = []


class Page:
    """The visible text of a page, its main container, and the containers on wanted paths."""

    def __init__(self, html: str, tags: Tags, paths: tuple[str, ...] = ()) -> None:
        self.parts: list[str] = []
        self.tags = tags
        self.open = [Counter(), Counter(), Counter()]
        self.found: dict[str, list[Element]] = {path: [] for path in paths}
        self.root = self.top = Element("", "", None, 0)
        self.root.place = steps = {}
        for path in paths:
            place = steps
            for step in path.split(">") if path else ():
                place = place.setdefault(step, {})
            place[None] = path
        self._enter(self.root)
        for tag, rest in tokens(html):
            if not tag:
                self._text(rest)
            elif tag[0] == "/":
                self._end(tag[1:])
            else:
                self._start(tag, rest)
        while self.top is not self.root:
            self._close()
        self.root.last = len(self.parts)

    def _text(self, text: str) -> None:
        at = self.top
        if at.hidden or (at.header and not at.heading):
            return
        self.parts.append(unescape(text))
        if not at.linked:
            at.size += len(text.strip())

    def _start(self, tag: str, rest: str) -> None:
        if tag in _RAW or tag in ("html", "head", "body"):
            return
        inline = tag in _INLINE
        if not inline:
            self.parts.append(" ")
        if tag in _VOID:
            return
        hidden, header, step = self.tags[tag, rest]
        if inline and not hidden and not self.open[2][tag]:
            self.top.linked |= tag == "a"
            return
        if not inline:
            if self.open[2]["p"]:
                self._end("p")
            for ended in _ENDS.get(tag, ()):
                self._end(ended)
        element = Element(tag, step, self.top, len(self.parts))
        element.hidden |= hidden
        if header:
            element.header = True
            element.hidden |= self.top is self.root
        if tag in _HEADINGS:
            element.heading = True
            element.titles = int(tag == "h1" and not element.hidden)
        if self.top.place is not None:
            element.place = self.top.place.get(element.step)
        self.open[self._kind(tag)][tag] += 1
        for kind in _SCOPES.get(tag, ()):
            element.outer.append((kind, self.open[kind]))
            self.open[kind] = Counter()
        self.top = element
        self._enter(element)

    def _enter(self, element: Element) -> None:
        if element.place and None in element.place:
            self.found[element.place[None]].append(element)

    @staticmethod
    def _kind(tag: str) -> int:
        return 0 if tag in _ITEMS else 1 if tag in _PARTS else 2

    def _end(self, tag: str) -> None:
        if tag == "a":
            self.top.linked = False
        if tag not in _INLINE:
            self.parts.append(" ")
        kind = self._kind(tag)
        # A table may end within its cells; whatever else isn't open here is no end.
        while tag == "table" and not self.open[2][tag] and self.open[1].total():
            self._close()
        if self.open[kind][tag]:
            while self._close() != tag:
                pass

    def _close(self) -> str:
        element = self.top
        for kind, counts in element.outer:
            self.open[kind] = counts
        self.open[self._kind(element.tag)][element.tag] -= 1
        element.last = len(self.parts)
        above = self.top = element.parent
        above.size += element.size
        above.titles += element.titles
        if element.tag in _CONTAINERS and (above.heavy is None
                                           or element.size > above.heavy.size):
            above.heavy = element
        return element.tag

    def main(self) -> Element:
        """The smallest container with most of the running text and the page's title; an
        article is never cut further."""
        at = self.root
        while (at.tag != "article" and at.heavy is not None and at.heavy.size >= MOST * at.size
               and (at.heavy.titles or not at.titles)):
            at = at.heavy
        return at

    def path(self, element: Element) -> str:
        steps = []
        while element is not self.root:
            steps.append(element.step)
            element = element.parent
        return ">".join(reversed(steps))

    def text(self, elements: list[Element]) -> str:
        return " ".join(" ".join("".join(self.parts[e.first:e.last]) for e in elements).split())


def main_text(html: str, tags: Tags, paths: tuple[str, ...] = ()) -> str:
    """The text on the page's own main path if that is among ``paths``, or else on the first of
    them that holds any text, or else of the page's own main container."""
    page = Page(html, tags, paths)
    own = page.main()
    path = page.path(own)
    for wanted in ([path] if path in page.found else []) + list(paths):
        text = page.text(page.found[wanted])
        if text:
            return text
    return page.text([own])


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty if it has none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)",
                                       1), F.lit(""))


def winning_paths(pages: DataFrame) -> DataFrame:
    """(host, paths): the paths with at least the share ``WINNING`` of the votes of a host's
    pages, most votes first.  ``pages`` has the columns host and text (the HTML)."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tags = Tags()
        for batch in batches:
            for part, texts in slices(batch):
                chosen = []
                for html in texts:
                    page = Page(html, tags)
                    main = page.main()
                    chosen.append(page.path(main) if main.size else None)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(chosen, pa.string())],
                                                 ["host", "path"])

    votes = materialize(pages.where("host != ''").select("host", "text")
                        .mapInArrow(vote, "host string, path string").where("path is not null")
                        .groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes")))
    totals = votes.groupBy("host").agg(F.sum("votes").alias("total"))
    # At most 1 / WINNING rows of a host are left to gather.
    return (votes.join(totals, "host").where(F.col("votes") >= WINNING * F.col("total"))
            .groupBy("host").agg(F.expr("""transform(array_sort(collect_list(
                struct(-votes as votes, path))), v -> v.path)""").alias("paths")))


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """One row (id, url, text, n_chars) for each row of ``pages``: the page's main text.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    left out; of a header within the main text its headings stay.  Character references are
    decoded and each stretch of white space becomes one space.  NULL and empty pages, and pages
    without text, give an empty text.  Pages without a usable URL are judged alone.  Rows with
    equal or NULL ids stay separate; other columns aren't read.  Pages are parsed whole, in time
    proportional to their length, however deeply nested or broken they are.
    """
    send_few_rows(pages.sparkSession)
    rows = pages.select(pages[id_column].alias("id"), pages[url_column].alias("url"),
                        host_of(pages[url_column]).alias("host"),
                        text_of(pages, html_column).alias("text"))
    winners = broadcast_if_small(materialize(winning_paths(rows)), BROADCAST_HOSTS)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tags = Tags()
        for batch in batches:
            for part, texts in slices(batch):
                paths = part.column(3).to_pylist()
                found = [main_text(t, tags, tuple(p or ())) for t, p in zip(texts, paths)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(found, pa.string()),
                     pa.array(list(map(len, found)), pa.int64())], ["id", "url", "text", "n_chars"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.join(winners, "host", "left").select("id", "url", "text", "paths")
            .mapInArrow(extract, f"id {kind}, url string, text string, n_chars bigint")
            .withColumnRenamed("id", id_column).withColumnRenamed("url", url_column))
