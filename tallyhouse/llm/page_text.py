"""Main text of web pages, by their structure and by comparison with the nearest page of the same site.

A page's blocks of text each get a role from the elements around them.  Blocks
inside the main part or an article are its text; menus, footers, adverts and the
like are not.  Pages without either leave blocks of unknown role.  Those are compared
with the page of the same host whose URL path is nearest: lines that the longest
common subsequence of both pages shares come from the site's template and are
deleted, and the rest is the page's own text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bitmap import possibly_among
from tallyhouse.llm.ordering import with_neighbours

# Elements whose text is never shown, or is not part of the page's text.
UNSEEN = {"script", "style", "template", "noscript", "head", "title", "svg", "iframe", "object", "canvas", "audio",
          "video", "annotation", "annotation-xml"}
# Elements that can stand in a page's head; any other ends a head left open, as browsers do.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
# Elements that hold a page's frame rather than its text.
FRAME = {"nav", "footer", "aside", "form", "button", "select", "textarea", "menu", "dialog"}
# Names of the same things where they are told by class, id or role.
FRAME_NAME = re.compile(
    r"(^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|form|header|masthead|menu"
    r"|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|search|share|sharing|sidebar|social|sponsored"
    r"|subscribe|complementary|contentinfo|dialog|alert)($|[\s_-])"
    # Page builders name every part of a page some-widget, its article too.
    r"|(^|\s)widgets?($|[\s_-])", re.IGNORECASE)
ARTICLE_NAME = re.compile(r"(^|[\s_-])(main|article|content|post|entry|story)($|[\s_-])", re.IGNORECASE)
# Elements that continue the line they stand in.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
          "math", "semantics", "annotation", "annotation-xml", "mfrac", "mi", "mn", "mo", "mover", "mpadded", "mroot", "mrow", "ms", "mspace", "msqrt",
          "mstyle", "msub", "msubsup", "msup", "mtext", "munder", "munderover"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that end an open paragraph, as browsers do.
PARAGRAPH_END = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1",
                 "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}

# How surely an element holds the page's own text.
UNKNOWN, NAMED, MARKED = range(3)
# Whether text is out of sight or in a frame element; in an element that only its name, or a form, makes a frame; or neither.
OUT, DOUBTFUL, SHOWN = range(3)


class _Blocks(HTMLParser):
    """Collects a page's blocks of text as (certainty, text); those of doubtful frames apart."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: dict[int, list[tuple[int, str]]] = {DOUBTFUL: [], SHOWN: []}
        self.has_main = False
        self.open: list[tuple[str, int, int]] = []  # tag, whether its text counts, certainty
        self.line: list[tuple[int, str]] = []

    def _state(self) -> tuple[int, int]:
        return self.open[-1][1:] if self.open else (SHOWN, UNKNOWN)

    def end_block(self) -> None:
        for counts, blocks in self.blocks.items():
            text = " ".join("".join(data for place, data in self.line if place == counts).split())
            if text:
                blocks.append((self._state()[1], text))
        self.line = []

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag == "br":
            self.line.append((self._state()[0], " "))
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
        if tag in PARAGRAPH_END:
            self._close_paragraph()
        counts, certainty = self._state()
        values = {k: v or "" for k, v in attrs}
        names = " ".join(values.get(k, "") for k in ("class", "id", "role"))
        if tag in UNSEEN or "hidden" in values or re.search(r"display\s*:\s*none", values.get("style", "")):
            counts = OUT
        elif tag in FRAME or tag == "header" and certainty < MARKED:
            # Some sites put whole pages in one form.
            counts = min(counts, DOUBTFUL if tag == "form" else OUT)
        elif names and FRAME_NAME.search(names) and tag not in ("html", "body", "article", "main"):
            # The header of an article holds its title.
            if certainty < MARKED or FRAME_NAME.search(re.sub(r"(?i)header|masthead", "", names)):
                counts = min(counts, DOUBTFUL)
        if tag in ("article", "main") or values.get("role") == "main":
            certainty = MARKED
            self.has_main = True
        elif names and tag not in ("html", "body") and ARTICLE_NAME.search(names):
            certainty = max(certainty, NAMED)
        self.open.append((tag, counts, certainty))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # in HTML, the slash of <p/> means nothing

    def _close_paragraph(self) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == "p":
                del self.open[at:]
                return
            if self.open[at][0] not in INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if self._state()[0]:
            self.line.append((self._state()[0], data))


def page_blocks(html: str) -> list[tuple[int, str]]:
    """A page's blocks of text outside its frame, each with how surely it is the page's own text.

    Names can mislead: a class such as ``has-sidebar`` often stands around a whole
    page.  If nothing else is left of a page without article or main part, the
    text in elements that only their name, or a form, makes a frame is its text.
    """
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks[SHOWN] or ([] if parser.has_main else parser.blocks[DOUBTFUL])


def without_shared_lines(lines: list[str], other: list[str]) -> list[str]:
    """``lines`` without those in a longest common subsequence with ``other``."""
    positions: dict[str, list[int]] = {}
    for j in range(len(other) - 1, -1, -1):
        positions.setdefault(other[j], []).append(j)
    # For each length, the common subsequence that ends soonest in ``other``, as linked (line, rest) pairs.
    ends: list[int] = []
    chains: list[tuple] = []
    for i, line in enumerate(lines):
        for j in positions.get(line, ()):
            at = bisect_left(ends, j)
            chain = (i, chains[at - 1] if at else None)
            ends[at:at + 1], chains[at:at + 1] = [j], [chain]
    shared, chain = set(), chains[-1] if chains else None
    while chain:
        shared.add(chain[0])
        chain = chain[1]
    return [line for i, line in enumerate(lines) if i not in shared]


_BLOCKS = "array<struct<certainty: int, text: string>>"


def _parse(pages: pa.Array) -> pa.Array:
    found = [[{"certainty": certainty, "text": text} for certainty, text in page_blocks(page.as_py() or "")] for page in pages]
    return pa.array(found, pa.list_(pa.struct([("certainty", pa.int32()), ("text", pa.string())])))


def _own_lines(pages: pa.Array, named: pa.Array, others: pa.Array) -> pa.Array:
    # A page that shares all its lines is a copy of the other, not a template.
    return pa.array([without_shared_lines(page, other or []) or likely or page
                     for page, likely, other in zip(pages.to_pylist(), named.to_pylist(), others.to_pylist())],
                    pa.list_(pa.string()))


def main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """The main text of each page, from its whole HTML.

    Returns the pages without their HTML and with ``text``: the page's blocks of
    text, one a line, character references decoded, white space inside a block
    as one space.  An input column named ``text`` is replaced.

    Null and empty pages, and pages of nothing but a frame, have the text "".
    Repeated rows each get their text.  A page without a marked article or main
    part is compared with the nearest URL of its host; a page without a URL, or
    alone on its host, keeps all lines outside its frame.  If the nearest page has
    all its lines, those in elements named like an article stay, or else all.

    Each page is parsed once; its blocks are kept in the checkpoint folder.
    """
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in (html.lower(), "text")]
    # Not deterministic: else Spark may parse a page once for each use of the result.
    parse = F.arrow_udf(_parse, _BLOCKS).asNondeterministic()
    parsed = pages.select(*kept, F.col(url).alias("_url"), parse(F.col(html)).alias("_blocks")).checkpoint()

    def lines(certainty: int) -> Column:
        return F.filter("_blocks", lambda block: block["certainty"] == certainty)["text"]

    marked = F.exists("_blocks", lambda block: block["certainty"] == MARKED)
    unsure = ~marked & (F.size("_blocks") > 0) & F.col("_url").isNotNull()
    sure = parsed.where(~unsure).withColumn("_lines", F.when(marked, lines(MARKED)).otherwise(F.col("_blocks.text")))

    unsure = parsed.where(unsure).join(_nearest_urls(parsed.select("_url")).withColumnRenamed("_url", "_of"), F.col("_url") == F.col("_of"), "left")
    wanted = unsure.where("_nearest is not null").select(F.col("_nearest").alias("_other")).distinct().checkpoint()
    # Only pages that others are compared with are shuffled.
    compared = parsed.where(possibly_among(wanted, "_other")(F.col("_url")))
    others = (compared.select(F.col("_url").alias("_at"), F.col("_blocks.text").alias("_shared")).join(wanted, F.col("_at") == F.col("_other"))
              .groupBy("_other").agg(F.min("_shared").alias("_shared")))
    unsure = (unsure.join(others, F.col("_nearest") == F.col("_other"), "left")
              .withColumn("_lines", F.arrow_udf(_own_lines, "array<string>")(
                  F.col("_blocks.text"), lines(NAMED), F.col("_shared"))))
    both = sure.select(*kept, "_lines").unionByName(unsure.select(*kept, "_lines"))
    return both.select(*kept, F.array_join("_lines", "\n").alias("text"))


def _nearest_urls(urls: DataFrame) -> DataFrame:
    """For each URL, that of the same host whose path is nearest: of its two neighbours in order, the more similar."""
    parts = r"^(?:[^/?#]*:)?//([^/?#]*)([^?#]*)"
    urls = urls.where("_url is not null").select(
        F.lower(F.regexp_extract("_url", parts, 1)).alias("host"), F.regexp_extract("_url", parts, 2).alias("path"), "_url")
    near = with_neighbours(urls.distinct())
    away = [F.when(F.col(f"{side}.host") == F.col("host"), F.levenshtein("path", f"{side}.path")) for side in ("before", "after")]
    nearest = (F.when(away[0] <= F.coalesce(away[1], away[0]), F.col("before._url"))
               .when(away[1].isNotNull(), F.col("after._url")))
    return near.select("_url", nearest.alias("_nearest"))
