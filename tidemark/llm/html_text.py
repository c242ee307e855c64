"""Visible text of web pages, laid out as a reader sees it.

A tolerant parser builds the element tree as browsers do for common faults: an
element implied by the next one is closed (a paragraph by a block, a list item
by a list item, a cell by a cell), end tags without a start are ignored, and
comments, scripts and styles hold no elements. The renderer then walks the tree
and writes all text that is displayed: white space is collapsed except in
preformatted text, blocks stand on lines of their own with a blank line around
paragraphs, list items are indented with their bullet or number, and the cells
of a table keep their lines and are padded so that columns line up.

Each page is parsed on its own, so pages are spread over tasks as they are read
and nothing is shuffled.
"""

from __future__ import annotations

import html
import re
import sys
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

# Pages are parsed in Python tasks; the code is shipped with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^\"'>]|\"[^\"]*+\"|'[^']*+')*+)>|<!--|<[!?/]")
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
SPACE = re.compile(r"[ \t\n\r\f]+")
NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(hidden|collapse|visible)", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe noembed noframes".split())
UNSEEN = (RAW - {"textarea"}) | {"head", "datalist", "audio", "video", "object", "canvas"}
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure fieldset".split())
BLOCK = SPACED | frozenset("html body address article aside center dd details dialog div dt fieldset figcaption footer "
                           "form header hgroup hr legend li main menu nav option section summary caption tr".split())
# A start tag closes the nearest open element named here, unless one of the limits lies between.
CLOSED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}), "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr"}, {"table"}), "body": ({"head"}, set()),
    **{group: ({"thead", "tbody", "tfoot"}, {"table"}) for group in ("thead", "tbody", "tfoot")}}
# Elements that hold nothing but these; any other start tag or text closes them.
HOLDS_ONLY = {"head": frozenset("base basefont bgsound link meta title style script noscript template noframes".split()),
              "colgroup": frozenset(("col", "template"))}
ENDS_CAPTION = frozenset("caption colgroup col thead tbody tfoot tr td th".split())
ENDS_PARAGRAPH = BLOCK - {"html", "body", "tr", "option", "legend", "caption"}
TABLE_PARTS = frozenset("table td th caption".split())
DEEPEST_TABLE = 20
WIDEST_CELL = 40  # a longer one does not widen its column
WIDEST_TABLE = 400  # columns further right are not aligned
MOST_COLUMNS, MOST_ROWS = 1000, 65534  # that a cell may span


@dataclass
class Element:
    """An element with its children; text is a plain string among them.

    ``hidden`` takes all below it away. ``visible`` is None where the element
    around it decides; a visible part of an invisible element is shown.
    """

    tag: str
    hidden: bool = False
    visible: bool | None = None
    start: int = 1
    columns: int = 1
    rows: int = 1
    children: list = field(default_factory=list)


def _element(tag: str, attributes: str) -> Element:
    found = {}
    if attributes.strip(" /"):
        for name, *values in ATTRIBUTE.findall(attributes):
            found.setdefault(name.lower(), html.unescape(next((v for v in values if v), "")))
    style = found.get("style", "")
    visibility = VISIBILITY.search(style)
    element = Element(tag, "hidden" in found or bool(NO_DISPLAY.search(style)),
                      visibility[1].lower() == "visible" if visibility else None)
    if tag == "ol" and re.fullmatch(r"-?[0-9]{1,9}", found.get("start", "")):
        element.start = int(found["start"])
    if tag in ("td", "th"):
        columns, rows = (int(n) if re.fullmatch(r"[0-9]{1,9}", n) else 1
                         for n in (found.get("colspan", ""), found.get("rowspan", "")))
        element.columns = min(columns or 1, MOST_COLUMNS)
        element.rows = min(rows or MOST_ROWS, MOST_ROWS)  # 0 stands for all that follow
    return element


def parse(page: str) -> Element:
    """The element tree of a page."""
    root = Element("html")
    open_elements = [root]
    counts = Counter({"html": 1})  # of open elements, so that nothing is searched for in vain

    def close(names: set[str] | frozenset[str], limits: set[str] | frozenset[str]) -> None:
        if not any(counts[n] for n in names):
            return
        for depth in range(len(open_elements) - 1, 0, -1):
            tag = open_elements[depth].tag
            if tag in names:
                counts.subtract(e.tag for e in open_elements[depth:])
                del open_elements[depth:]
                return
            if tag in limits:
                return

    at = 0
    while at < len(page):
        tag = TAG.search(page, at)
        text = page[at:tag.start() if tag else len(page)]
        if text:
            text = html.unescape(text)
            if open_elements[-1].tag in HOLDS_ONLY and text.strip(" \t\n\r\f"):
                close({open_elements[-1].tag}, set())
            open_elements[-1].children.append(text)
        if not tag:
            break
        at = tag.end()
        if not tag[2]:  # a comment ends at its mark, a declaration at the next bracket
            mark = "-->" if tag[0] == "<!--" else ">"
            end = page.find(mark, at)
            at = len(page) if end < 0 else end + len(mark)
            continue
        name = tag[2].lower()
        if tag[1]:
            close({name}, TABLE_PARTS - {name} if name not in ("table", "tr", "tbody", "thead", "tfoot") else {"table"} - {name})
            continue
        if name in ("html", "body") and counts[name]:
            continue
        if name not in HOLDS_ONLY.get(open_elements[-1].tag, (name,)):
            close({open_elements[-1].tag}, set())
        if name in ENDS_CAPTION:
            close({"caption"}, {"table"})
        if name in CLOSED_BY:
            if name == "tr" or name in ("thead", "tbody", "tfoot"):
                close({"td", "th"}, {"table"})
                if name != "tr":
                    close({"tr"}, {"table"})
            close(*CLOSED_BY[name])
        if name in ENDS_PARAGRAPH:
            close({"p"}, TABLE_PARTS | {"button", "object"})
        element = _element(name, tag[3])
        open_elements[-1].children.append(element)
        if name in RAW:
            end = re.compile(f"</{re.escape(name)}[\\s/>]", re.I).search(page, at)
            stop = end.start() if end else len(page)
            element.children.append(html.unescape(page[at:stop]) if name == "textarea" else page[at:stop])
            at = page.find(">", stop) + 1 if end else len(page)
            at = at or len(page)
        elif name not in VOID:
            open_elements.append(element)
            counts[name] += 1
    return root


class Page:
    """Lines under construction."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.indent, self.bullet = 0, ""
        self.gap = False  # a blank line is due before the next text
        self.space = False  # so is a space

    def write(self, text: str) -> None:
        """Running text: white space collapsed, also across elements."""
        words = SPACE.sub(" ", text)
        if words.startswith(" "):
            self.space, words = True, words[1:]
        if not words:
            return
        self._begin()
        if self.space and self.line[1:] and not self.line[-1].endswith(" "):
            self.line.append(" ")
        self.space = words.endswith(" ")
        self.line.append(words[:-1] if self.space else words)

    def _begin(self) -> None:
        if not self.line:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = self.space = False
            lead = " " * (self.indent - len(self.bullet)) + self.bullet
            self.line, self.bullet = [lead], ""

    def end_line(self, gap: bool = False) -> None:
        """Start a new line if this one holds anything."""
        if self.line:
            self.lines.append("".join(self.line).rstrip(" "))
            self.line = []
        self.space = False
        self.gap = self.gap or gap

    def verbatim(self, text: str) -> None:
        """Preformatted text: as it is, line by line."""
        first, *rest = text.split("\n")
        if first:
            self._begin()
            self.line.append(first)
        for line in rest:
            if self.line:
                self.end_line()
            else:
                self.lines.append("")
            if line:
                self._begin()
                self.line.append(line)

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


def _shown(element: Element, around: bool) -> bool:
    return around if element.visible is None else element.visible


def _rows(table: Element, shown: bool) -> list[tuple[Element, bool]]:
    """The rows of a table, each with whether its text is visible."""
    rows = []
    for child in table.children:
        if isinstance(child, Element) and not child.hidden:
            if child.tag == "tr":
                rows.append((child, _shown(child, shown)))
            elif child.tag in ("thead", "tbody", "tfoot"):
                rows += [(r, _shown(r, _shown(child, shown))) for r in child.children
                         if isinstance(r, Element) and r.tag == "tr" and not r.hidden]
    return rows


def _columns(cells: list[list[Element]]) -> list[list[int]]:
    """The column that each cell starts in, given the spans of those before it."""
    taken: dict[int, int] = {}  # per column: the first row that is free again
    places = []
    for number, row in enumerate(cells):
        at, starts = 0, []
        for cell in row:
            while taken.get(at, 0) > number:
                at += 1
            starts.append(at)
            if cell.rows > 1:
                taken.update(dict.fromkeys(range(at, at + cell.columns), number + cell.rows))
            at += cell.columns
        places.append(starts)
    return places


def _table(table: Element, page: Page, depth: int, shown: bool) -> None:
    """Rows of a table with their cells side by side, other content above.

    A cell keeps its lines. Each starts where its column does, or two spaces after
    a longer cell before it.
    """
    rows = _rows(table, shown)
    cells = [[c for c in r.children if isinstance(c, Element) and c.tag in ("td", "th") and not c.hidden] for r, _ in rows]
    used = {id(r) for r, _ in rows} | {id(c) for row in cells for c in row}
    groups = [(c, _shown(c, shown)) for c in table.children if isinstance(c, Element)
              and c.tag in ("thead", "tbody", "tfoot") and not c.hidden]
    for part, visible in [(table, shown), *groups, *rows]:
        for child in part.children:  # captions and misplaced text stay visible
            if isinstance(child, str):
                if visible:
                    page.write(child)
            elif id(child) not in used and child.tag not in ("thead", "tbody", "tfoot", "colgroup"):
                render(child, page, depth, visible)
                page.end_line()
    page.end_line()

    texts = [[render(c, Page(), depth + 1, visible).text().split("\n") for c in row] for row, (_, visible) in zip(cells, rows)]
    places = _columns(cells)
    widths: dict[int, int] = {}
    for row, starts, lines in zip(cells, places, texts):
        for cell, start, text in zip(row, starts, lines):
            width = max(map(len, text))
            fits = cell.columns == 1 and width <= WIDEST_CELL
            widths[start] = max(widths.get(start, 0), width if fits else 0)
    offsets, offset = {}, 0
    for start in sorted(widths):
        offsets[start] = min(offset, WIDEST_TABLE)
        offset += widths[start] + 2
    for starts, lines in zip(places, texts):
        height = max(map(len, lines), default=0)
        merged = [""] * height
        for start, text in zip(starts, lines):
            for i, line in enumerate(text):
                if line:
                    gap = 2 if merged[i] else 0
                    merged[i] = merged[i].ljust(max(offsets[start], len(merged[i]) + gap)) + line
        if any(merged):
            page.verbatim("\n".join(merged))
            page.end_line()


def render(element: Element, page: Page, depth: int = 0, shown: bool = True) -> Page:
    """Write the visible text of an element and all below it to ``page``."""
    # (node, whether it is left, whether text stands as it is, numbers of the list around it, whether text is shown)
    todo: list[tuple] = [(element, False, False, None, shown)]
    while todo:
        node, leaving, plain, numbers, shown = todo.pop()
        if isinstance(node, str):
            if shown:
                (page.verbatim if plain else page.write)(node)
            continue
        tag = node.tag
        if leaving:
            if tag in ("ul", "ol", "menu", "dd", "blockquote"):
                page.indent -= 2 + 2 * (tag == "ol")
            if tag == "li":
                page.bullet = ""
            page.end_line(gap=tag in SPACED and not (tag in ("ul", "ol") and page.indent))
            continue
        if node.hidden or tag in UNSEEN:
            continue
        shown = _shown(node, shown)
        if tag == "br":
            if page.line:
                page.end_line()
            else:
                page.gap = True
            continue
        if tag == "table" and depth < DEEPEST_TABLE:
            page.end_line(gap=True)
            _table(node, page, depth, shown)
            page.end_line(gap=True)
            continue
        if tag in BLOCK:
            page.end_line(gap=tag in SPACED and not (tag in ("ul", "ol") and page.indent))
            todo.append((node, True, plain, numbers, shown))
        if tag in ("td", "th"):
            page.space = True
        if tag in ("ul", "ol", "menu", "dd", "blockquote"):
            page.indent += 2 + 2 * (tag == "ol")
        if tag == "li":
            page.bullet = "- "
            if numbers:
                page.bullet = f"{numbers[0]}. "
                numbers[0] += 1
        inner = [node.start] if tag == "ol" else None
        plain = plain or tag in ("pre", "textarea")
        todo += [(child, False, plain, inner, shown) for child in reversed(node.children)]
    return page


def visible_text(page: str | None) -> str | None:
    """The visible text of a page; None for None."""
    return None if page is None else render(parse(page), Page()).text()


def visible_text_column(page: Column) -> Column:
    """The visible text of a column of pages."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([visible_text(p) for p in pages], dtype=object)

    return extract(page)


def extracted(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``<id_col>, text`` for every row of ``pages``: all visible text, laid out.

    A NULL page has a NULL text; one that shows nothing has an empty one. Other
    columns are ignored.
    """
    return pages.select(F.col(id_col), visible_text_column(F.col(html_col)).alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every stored page."""
    return extracted(read_table(spark, folder, "pages"))
