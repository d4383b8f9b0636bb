"""Turn crawled pages into an element table, in worker processes, batch by batch.

Each page is tokenised with the standard library's ``html.parser`` inside
``mapInPandas``; selection and assembly are then ordinary DataFrame work.  The
tree is rebuilt with a forgiving rule that suits broken pages:

* an end tag closes everything opened since its matching start tag,
* a stray end tag is ignored,
* void elements (``img``, ``br``, ...) never open,
* markup inside comments and ``script``/``style`` bodies is not markup.

Element rows: ``page_id, pos, tag, attrs, ancestors, text``.  ``pos`` numbers
start tags from 0 in document order; ``ancestors`` lists the ``pos`` of every
open element around it (outermost first), so "inside" becomes an equi-join on
an exploded ancestor instead of a range join.  ``text`` is the element's text
content with script and style bodies left out.

Callers pass the tags they need: positions still count every element, but
only those tags are emitted, which keeps the traffic to the JVM small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

from tablewright.sources.tables import deal_out

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
RAW_TEXT = frozenset(("script", "style"))

ELEMENT_SCHEMA = (
    "page_id bigint, pos int, tag string, attrs map<string,string>, "
    "ancestors array<int>, text string"
)
PAGE_TEXT_SCHEMA = "page_id bigint, title string, text string"


class _TreeBuilder(HTMLParser):
    def __init__(self, keep: frozenset[str] | None, with_text: bool):
        super().__init__(convert_charrefs=True)
        self.keep = keep
        self.with_text = with_text
        self.stack: list[list] = []  # [tag, pos, text_start, row_or_None]
        self.pieces: list[str] = []
        self.rows: list[list] = []
        self.count = 0
        self.raw_depth = 0
        self.title_parts: list[str] | None = None
        self.title: str | None = None
        self.visible: list[str] = []

    def _open(self, tag: str, attrs, void: bool) -> None:
        pos = self.count
        self.count += 1
        row = None
        if self.keep is None or tag in self.keep:
            amap: dict[str, str | None] = {}
            for k, v in attrs:
                if k not in amap:
                    amap[k] = v
            row = [pos, tag, amap, [e[1] for e in self.stack], ""]
            self.rows.append(row)
        if void:
            return
        self.stack.append([tag, pos, len(self.pieces), row])
        if tag in RAW_TEXT:
            self.raw_depth += 1
        if tag == "title" and self.title is None:
            self.title_parts = []

    def _close_top(self) -> None:
        tag, _, start, row = self.stack.pop()
        if row is not None and self.with_text:
            row[4] = "".join(self.pieces[start:])
        if tag in RAW_TEXT:
            self.raw_depth -= 1
        if tag == "title" and self.title_parts is not None:
            self.title = "".join(self.title_parts)
            self.title_parts = None

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, tag in VOID)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, True)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                while len(self.stack) > i:
                    self._close_top()
                return

    def handle_data(self, data):
        if self.raw_depth:
            return
        self.pieces.append(data)
        if self.title_parts is not None:
            self.title_parts.append(data)
        else:
            self.visible.append(data)

    def finish(self) -> None:
        self.close()
        while self.stack:
            self._close_top()


def parse_page(html: str, keep: frozenset[str] | None = None, with_text: bool = True) -> _TreeBuilder:
    builder = _TreeBuilder(keep, with_text)
    builder.feed(html)
    builder.finish()
    return builder


def _element_batches(
    batches: Iterable[pd.DataFrame], keep: frozenset[str] | None, with_text: bool
) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {"page_id": [], "pos": [], "tag": [], "attrs": [], "ancestors": [], "text": []}
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            if html is None:
                continue
            for pos, tag, amap, anc, text in parse_page(html, keep, with_text).rows:
                out["page_id"].append(page_id)
                out["pos"].append(pos)
                out["tag"].append(tag)
                out["attrs"].append(amap)
                out["ancestors"].append(anc)
                out["text"].append(text if with_text else None)
        # An empty frame cannot carry the map column through Arrow, and there is nothing to send.
        if out["page_id"]:
            yield pd.DataFrame(out)


def elements(pages: DataFrame, tags: Iterable[str] | None = None, with_text: bool = True) -> DataFrame:
    """Element table of ``pages(page_id, html)``; only ``tags`` are emitted when given."""
    keep = None if tags is None else frozenset(t.lower() for t in tags)
    src = deal_out(pages.select("page_id", "html"), "page_id")
    return src.mapInPandas(lambda it: _element_batches(it, keep, with_text), ELEMENT_SCHEMA)


def _text_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        ids, titles, texts = [], [], []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            if html is None:
                continue
            b = parse_page(html, keep=frozenset(), with_text=False)
            ids.append(page_id)
            titles.append(b.title)
            texts.append(" ".join(b.visible))
        if ids:
            yield pd.DataFrame({"page_id": ids, "title": titles, "text": texts})


def page_texts(pages: DataFrame) -> DataFrame:
    """Title and visible text of each page: entities decoded, script/style bodies and the
    title left out of the text, text nodes separated by a space."""
    return deal_out(pages.select("page_id", "html"), "page_id").mapInPandas(_text_batches, PAGE_TEXT_SCHEMA)
