"""Layout-aware text of HTML pages.

The mark-up is read once, left to right. A stack of open elements supplies the end tags that HTML
lets authors leave out and tells which text is visible; block elements, list items and table cells
decide line breaks, bullets and columns, much as a text browser would show the page.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.common import column, fields, map_texts, table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
HIDDEN = frozenset("""script style title head template noscript iframe noembed noframes object audio video canvas datalist
    desc metadata defs symbol annotation annotation-xml""".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tr ul
    caption option""".split())
# Labels of a drawing stand on lines of their own too, but do not end a paragraph.
LINES = BLOCKS | {"text"}
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
# A start tag of the key's kind closes these open elements, up to the nearest of the last set.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
          "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select", "datalist"}),
          "tbody": ({"thead", "tbody", "tr", "td", "th", "caption"}, {"table"}),
          "tfoot": ({"thead", "tbody", "tr", "td", "th", "caption"}, {"table"}),
          "body": ({"head"}, {"html"})}
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*'|[\"'])*+)>", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_MAY_HIDE = re.compile(r"hidden|display", re.I)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Table:
    """Rows of cells, each a text and the columns it spans, and the caption and other text outside cells."""

    rows: list[list[tuple[str, int]]] = field(default_factory=list)
    loose: list[str] = field(default_factory=list)


@dataclass
class Element:
    """An open element; ``list_item`` counts the items of a list, ``span`` the columns of a cell."""

    name: str
    hidden: bool
    preformatted: bool
    list_item: int = 0
    span: int = 1


def _attributes(text: str) -> dict[str, str]:
    return {name.lower(): a or b or c for name, a, b, c in reversed(_ATTRIBUTE.findall(text))}


def _invisible(text: str) -> bool:
    """Whether an element is hidden by its attribute or its own style; other attributes don't hide it."""
    if not _MAY_HIDE.search(text):
        return False
    attributes = _attributes(text)
    return "hidden" in attributes or bool(_INVISIBLE.search(attributes.get("style", "")))


class Page:
    """Builds the visible text while tags open and close.

    ``places`` has the positions of the open elements by name, so that no tag searches all of them."""

    def __init__(self) -> None:
        self.open: list[Element] = []
        self.places: dict[str, list[int]] = defaultdict(list)
        self.lists: list[Element] = []
        self.tables: list[tuple[list, Table]] = []
        self.parts: list[str] = []

    def _break(self, lines: int) -> None:
        """End the current line; leave ``lines - 1`` empty lines before what follows."""
        while self.parts and self.parts[-1] == " ":
            self.parts.pop()
        have = 0
        while have < lines and have < len(self.parts) and self.parts[-1 - have] == "\n":
            have += 1
        if self.parts:
            self.parts.extend("\n" * (lines - have))

    def _gap(self, name: str) -> int:
        nested = name in ("ul", "ol") and bool(self.places["li"])
        return 2 if name in SPACED and not nested else 1

    def _keep_loose(self) -> None:
        """Move text that stands outside the cells to the table's own."""
        if text := "".join(self.parts).strip():
            self.tables[-1][1].loose.append(text)
        self.parts = []

    def text(self, raw: str) -> None:
        top = self.open[-1] if self.open else None
        if top and top.hidden:
            return
        raw = html.unescape(raw) if "&" in raw else raw
        if top and top.preformatted:
            self.parts.append(raw)
            return
        raw = _SPACE.sub(" ", raw)
        if raw[:1] == " " and (not self.parts or self.parts[-1] in ("\n", " ") or self.parts[-1].endswith(" ")):
            raw = raw[1:]
        if raw:
            self.parts.append(raw)

    def start(self, name: str, attributes: str) -> None:
        if name in BLOCKS and self.open and any(e.name == "p" for e in self.open[-3:]):
            self.end("p")
        if name in CLOSES:
            closed, scope = CLOSES[name]
            within = self._last(scope)
            above = [own[i] for c in closed if (i := bisect_right(own := self.places[c], within)) < len(own)]
            if above:
                self._close(min(above))
        outer = self.open[-1] if self.open else Element("", False, False)
        element = Element(name, outer.hidden or name in HIDDEN or _invisible(attributes),
                          outer.preformatted or name in ("pre", "textarea"))
        if not element.hidden:
            self._show_start(name, attributes)
        # Only drawings and formulas know tags that close themselves.
        closed = attributes.endswith("/") and self._last(("svg", "math")) >= 0
        if name not in VOID and not closed:
            self.places[name].append(len(self.open))
            self.open.append(element)
            if name in ("ul", "ol", "menu"):
                self.lists.append(element)
            elif name in ("td", "th") and (span := _attributes(attributes).get("colspan", "")).isdecimal():
                element.span = min(max(int(span[:9]), 1), 1000)

    def _last(self, names: Iterable[str]) -> int:
        """Position of the innermost open element with one of these names, -1 if there is none."""
        return max((self.places[n][-1] for n in names if self.places[n]), default=-1)

    def _show_start(self, name: str, attributes: str) -> None:
        if name == "br":
            self.parts.append("\n")
        elif name == "img" and (alt := re.search(r"\balt\s*=\s*(?:\"([^\"]+)\"|'([^']+)')", attributes, re.I)):
            self.text(alt[1] or alt[2])
        elif name in ("td", "th"):
            self.tables or self.start("table", "")
            self.tables[-1][1].rows or self.tables[-1][1].rows.append([])
            self._keep_loose()
        elif name == "tr" and self.tables:
            self.tables[-1][1].rows.append([])
            self._keep_loose()
        elif name in LINES:
            self._break(self._gap(name))
        if name == "table":
            self.tables.append((self.parts, Table()))
            self.parts = []
        elif name == "li":
            lists = self.lists
            if lists:
                lists[-1].list_item += 1
            mark = f"{lists[-1].list_item}. " if lists and lists[-1].name == "ol" else "- "
            self.parts.append("  " * (len(lists) - 1) + mark)

    def end(self, name: str) -> None:
        at = self._last((name,))
        # An end tag within a cell closes nothing outside it, unless it ends a part of the table.
        outside = name not in ("tr", "table", "tbody", "thead", "tfoot", "body", "html")
        if at >= 0 and not (outside and self._last(("td", "th", "table")) > at):
            self._close(at)

    def _close(self, at: int) -> None:
        while len(self.open) > at:
            element = self.open.pop()
            self.places[element.name].pop()
            if self.lists and self.lists[-1] is element:
                self.lists.pop()
            if element.hidden:
                continue
            if element.name in ("td", "th") and self.tables and self.tables[-1][1].rows:
                self.tables[-1][1].rows[-1].append((" ".join("".join(self.parts).split()), element.span))
                self.parts = []
            elif element.name == "table" and self.tables:
                self._close_table()
            elif element.name in LINES:
                self._break(self._gap(element.name))

    def _close_table(self) -> None:
        self._keep_loose()
        self.parts, done = self.tables.pop()
        # Cells of one column set the widths; a wider cell takes the room of the columns it spans.
        widths: list[int] = []
        for row in done.rows:
            at = 0
            for text, span in row:
                if span == 1:
                    widths.extend([0] * (at + 1 - len(widths)))
                    widths[at] = max(widths[at], len(text))
                at = min(at + span, 1000)
        lines = []
        for row in done.rows:
            cells, at = [], 0
            for text, span in row:
                spanned = widths[at:at + span]
                cells.append(text.ljust(sum(spanned) + 3 * (len(spanned) - 1)))
                at = min(at + span, 1000)
            lines.append(" | ".join(cells).rstrip() if any(text for text, _ in row) else "")
        for line in [*done.loose, *lines]:
            if line:
                self.parts.extend([line, "\n"])
        self._break(2)

    def finish(self) -> str:
        self._close(0)
        while self.tables:
            self._close_table()
        return "".join(self.parts).strip("\n ")


def visible_text(page: str | None) -> str:
    """All text that a reader of the page would see, laid out in lines."""
    out, at, page = Page(), 0, page or ""
    # No tag ends after the last '>', so none is looked for there.
    last = page.rfind(">") + 1
    while token := _TOKEN.search(page, at, last):
        if token.start() > at:
            out.text(page[at:token.start()])
        at = token.end()
        if token[0].startswith("<!--") and not token[0].endswith("-->"):
            return out.finish()
        if not token[2]:
            continue
        name = token[2].lower()
        if token[1]:
            out.end(name)
            continue
        out.start(name, token[3])
        if name in RAW and out.open and out.open[-1].name == name:
            close = re.compile(f"</{name}[\\s/>]", re.I).search(page, at)
            out.text(page[at:close.start() if close else len(page)])
            at = close.start() if close else len(page)
    unfinished = re.compile("<[!?]").search(page, at)
    out.text(page[at:unfinished.start() if unfinished else len(page)])
    return out.finish()


def extract_text(pages: DataFrame, source: str = "html", target: str = "text") -> DataFrame:
    """``pages`` with the column ``source`` replaced by ``target``, the page's visible text.

    Scripts, styles, templates and elements hidden by attribute or inline style are left out;
    other attributes hide nothing. A cell that spans columns takes their room.
    menus and footers, which a reader sees, stay. Blocks stand on lines of their own, list items
    get a dash or number, and table cells are padded to columns, below the table's caption and any
    text between its cells. Null, empty and text-free pages
    give an empty text; mark-up that breaks off is read as if closed at the end. The time for a page
    grows with its length, however it is nested. Repeated rows stay. A column named ``target`` is
    replaced.
    """
    keep = [c for c in pages.columns if c not in (source, target)]

    def render(batch: pa.RecordBatch) -> dict:
        return {c: column(batch, c) for c in keep} | {
            target: pa.array([visible_text(page) for page in column(batch, source).to_pylist()], pa.string())}

    return map_texts(pages.select(*keep, source), fields(pages, *keep, **{target: "string"}), render, source)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(table(spark, folder, "pages")).select("page_id", "url", F.length("text").alias("n_chars"), "text")
