"""Lay out web pages as plain text.

A page becomes a tree, with the end tags that authors may leave out put in.
Then everything a reader would see is written: paragraphs apart, list items
with their marks, table cells in aligned columns, preformatted text as it is.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<", re.S)
ATTRIBUTE = re.compile(r"([^\s=\"'/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"']+))?")
NOT_SHOWN = re.compile(r"(?<![\w-])display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"(?<![\w-])visibility\s*:\s*(hidden|collapse|visible|initial)", re.I)

#: Elements without an end tag, with text that holds no tags, and that are never shown.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset("head title script style template noscript iframe noembed noframes datalist object audio video canvas".split())

#: Drawings and formulas, and what they hold besides the text that is shown.
FOREIGN = ("svg", "math")
FOREIGN_HIDDEN = frozenset("annotation annotation-xml defs desc metadata".split())

#: Elements with a blank line around them, and those that only start a new line.
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure hr".split())
OWN_LINE = frozenset("html body div section article aside header footer nav main address form fieldset li dt dd tr caption figcaption details summary option legend center text".split())

#: What a start tag ends if it is still open, and the elements it doesn't look beyond.
ENDS = {
    **dict.fromkeys((APART | OWN_LINE) - {"li", "dt", "dd", "tr", "caption", "option", "text"}, (frozenset({"p"}), frozenset("table td th button object".split()))),
    "li": (frozenset({"li", "p"}), frozenset("ul ol table td th".split())),
    "dt": (frozenset({"dt", "dd", "p"}), frozenset({"dl", "table"})),
    "dd": (frozenset({"dt", "dd", "p"}), frozenset({"dl", "table"})),
    "tr": (frozenset("tr td th caption p".split()), frozenset({"table"})),
    "td": (frozenset("td th caption p".split()), frozenset({"table", "tr"})),
    "th": (frozenset("td th caption p".split()), frozenset({"table", "tr"})),
    "tbody": (frozenset("thead tbody tfoot tr td th caption".split()), frozenset({"table"})),
    "tfoot": (frozenset("thead tbody tfoot tr td th caption".split()), frozenset({"table"})),
    "option": (frozenset({"option"}), frozenset({"select", "datalist"})),
    "body": (frozenset({"head"}), frozenset()),
}

#: The widest and tallest that HTML lets a cell be.
MOST_COLUMNS, MOST_ROWS = 1000, 65534

#: Tables within each other that are laid out in columns; the cells of deeper ones stand below each other.
NESTED = 10

#: Levels of lists and quotations that are indented; deeper ones stand below the last of these.
INDENTED = 40


@dataclass
class Element:
    tag: str
    hidden: bool = False
    start: int = 1
    visible: bool | None = None  # None: as the element around it
    spans: tuple[int, int] = (1, 1)  # columns and rows of a cell
    flat: bool = False  # part of a table that isn't laid out in columns
    children: list[Element | str] = field(default_factory=list)


def _span(value: str | None, most: int, zero: int) -> int:
    """How far a cell reaches; ``zero`` is what 0 stands for."""
    value = (value or "1").strip()
    return min(int(value[:9]), most) or zero if value.isascii() and value.isdecimal() else 1


def parse(page: str) -> Element:
    """The tree of a page. End tags without a start tag are left out; what is open at the end is closed there."""
    root = Element("html")
    path, position = [root], 0
    is_open: defaultdict[str, list[int]] = defaultdict(list)  # places in the path, by tag
    last_end = page.rfind(">")

    def close(place: int) -> None:
        for element in path[place:]:
            is_open[element.tag].pop()
        del path[place:]

    def innermost(tags: Iterable[str]) -> int:
        return max((is_open[t][-1] for t in tags if is_open[t]), default=0)

    while match := TOKEN.match(page, position):
        position = match.end()
        tag = match[2] and match[2].lower()
        if not tag:
            if not match[0].startswith(("<!", "<?")):
                path[-1].children.append(html.unescape(match[0]))
        elif match[1]:
            place = innermost((tag,))
            if place and place >= innermost(("table",)):  # an end tag within a table closes nothing outside it
                close(place)
        else:
            given = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(match[3])} if match[3] else {}
            ended, beyond = ENDS.get(tag, (frozenset(), frozenset()))
            if any(is_open[t] for t in ended):
                barrier = innermost(beyond)
                close(min((is_open[t][k] for t in ended if (k := bisect_right(is_open[t], barrier)) < len(is_open[t])), default=len(path)))
            foreign = tag in FOREIGN or any(is_open[t] for t in FOREIGN)
            style = given.get("style", "")
            if foreign:
                style = f"display:{given.get('display', '')};visibility:{given.get('visibility', '')};{style}"
            hidden = tag in HIDDEN or "hidden" in given or bool(NOT_SHOWN.search(style)) or (tag == "dialog" and "open" not in given) or (foreign and tag in FOREIGN_HIDDEN)
            visibility = VISIBILITY.findall(style)
            start = int(given["start"]) if tag == "ol" and given.get("start", "").isdecimal() else 1
            element = Element(tag, hidden, start, visibility[-1].lower() in ("visible", "initial") if visibility else None)
            element.flat = tag in ("table", "tr", "td", "th") and len(is_open["table"]) + (tag == "table") > NESTED
            if tag in ("td", "th"):
                element.spans = _span(given.get("colspan"), MOST_COLUMNS, 1), _span(given.get("rowspan"), MOST_ROWS, MOST_ROWS)
            if tag == "tspan" and not given.keys().isdisjoint(("x", "y", "dy")):
                path[-1].children.append(" ")  # it stands apart from the text before it
            path[-1].children.append(element)
            if foreign and match[3].endswith("/"):
                continue
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, position)
                stop = end.start() if end else len(page)
                element.children.append(html.unescape(page[position:stop]) if tag in ("title", "textarea") else page[position:stop])
                position = end.end() if end else len(page)
            elif tag not in VOID:
                is_open[tag].append(len(path))
                path.append(element)
        if position > last_end:  # no tag can end any more
            path[-1].children.append(html.unescape(re.sub(r"<!.*", "", page[position:], flags=re.S)))
            break
    return root


class Lines:
    """Text laid out so far: lines, the blank ones that are due, and the mark of the next one."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line = ""
        self.gap = 0
        self.indent: list[str] = []
        self.mark = ""

    def text(self, words: str) -> None:
        shown = re.sub(r"[ \t\r\n\f]+", " ", words)
        if not self.line or self.line.endswith(" "):
            shown = shown.lstrip(" ")
        self.line += shown

    def end_line(self, gap: int = 0) -> None:
        line = self.line.rstrip(" ")
        if line:
            self.put(line)
        self.line = ""
        self.gap = max(self.gap, gap)

    def put(self, line: str) -> None:
        self.lines += [""] * (self.gap if self.lines else 0)
        lead = "".join(self.indent[:INDENTED])
        if self.mark:
            lead = lead[: len(lead) - len(self.mark)] + self.mark
        self.lines.append((lead + line).rstrip(" "))
        self.gap, self.mark = 0, ""


@dataclass
class Cell:
    lines: list[str]
    columns: int
    rows: int


def _place(rows: list[list[Cell]]) -> list[list[tuple[int, int, list[str]]]]:
    """By row, the first column, the one after the last, and the lines of each cell, and of those that reach down into the row."""
    placed, above = [], []  # above: first column, end, and how many more rows
    for row in rows:
        cells, column, below = [(start, end, []) for start, end, _ in above], 0, 0
        above = [(start, end, more - 1) for start, end, more in above if more > 1]
        taken = sorted(cells)
        for cell in row:
            while below < len(taken) and taken[below][0] <= column:
                column, below = max(column, taken[below][1]), below + 1
            cells.append((column, column + cell.columns, cell.lines))
            if cell.rows > 1:
                above.append((column, column + cell.columns, cell.rows - 1))
            column += cell.columns
        placed.append(sorted(cells, key=lambda cell: cell[:2]))
    return placed


def _table(rows: list[list[Cell]]) -> Iterator[str]:
    """A table's lines: columns as wide as their widest line, two spaces apart.

    A cell over several columns is as wide as these together. One over several
    rows is written in the first, and its place in the others stays empty.
    """
    placed = _place(rows)
    starts = sorted({start for row in placed for start, *_ in row})
    number = {start: k for k, start in enumerate(starts)}
    offsets = [0] * (len(starts) + 1)  # where each column starts on the line
    ending: dict[int, list[tuple[int, int]]] = {}
    for start, end, lines in {(start, end, max(map(len, lines), default=0)) for row in placed for start, end, lines in row}:
        ending.setdefault(bisect_right(starts, end - 1), []).append((number[start], lines))
    for k in range(1, len(offsets)):
        offsets[k] = max([offsets[k - 1] + 2, *(offsets[start] + width + 2 for start, width in ending.get(k, []))])
    for row in placed:
        for k in range(max((len(lines) for *_, lines in row), default=0)):
            line = ""
            for start, _, lines in row:
                if k < len(lines):
                    line = line.ljust(offsets[number[start]]) + lines[k]
            yield line


def lay_out(page: str) -> str:
    """All visible text of a page."""
    out: list[Lines] = [Lines()]
    tables: list[list[list[Cell]]] = []
    numbers: list[int | None] = []
    pre = 0
    todo: list[tuple[Element | str, bool, bool]] = [(parse(page), False, True)]
    while todo:
        node, over, visible = todo.pop()
        now = out[-1]
        if isinstance(node, str):
            if not visible:
                continue
            if pre:
                *whole, now.line = (now.line + node).split("\n")
                for line in whole:
                    now.put(line)
            else:
                now.text(node)
            continue
        tag = "div" if node.flat else node.tag
        if not over:
            if node.hidden:
                continue
            visible = visible if node.visible is None else node.visible
            if not visible and tag in ("br", "hr"):
                continue
            if tag == "br":
                now.put(now.line.rstrip(" "))
                now.line = ""
                continue
            if tag in ("td", "th") and tables:
                if not tables[-1]:
                    tables[-1].append([])
                out.append(Lines())
            elif tag in APART or tag in OWN_LINE:
                now.end_line(int(tag in APART and not (tag in ("ul", "ol") and numbers)))
            if tag in ("ul", "ol"):
                numbers.append(node.start if tag == "ol" else None)
            elif tag == "li":
                mark = "- " if not numbers or numbers[-1] is None else f"{numbers[-1]}. "
                if numbers and numbers[-1] is not None:
                    numbers[-1] += 1
                now.indent.append(" " * len(mark))
                now.mark = mark if visible else ""
            elif tag in ("dd", "blockquote"):
                now.indent.append("    ")
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag == "hr":
                now.put("---")
            pre += tag == "pre"
            todo.append((node, True, visible))
            todo.extend((child, False, visible) for child in reversed(node.children))
            continue
        if tag in ("td", "th") and tables:
            now.end_line()
            out.pop()
            tables[-1][-1].append(Cell(now.lines, *node.spans))
        elif tag in APART or tag in OWN_LINE:
            now.end_line()
        if tag == "table":
            for line in _table(tables.pop()):
                now.put(line)
        elif tag in ("ul", "ol"):
            numbers.pop()
        elif tag in ("li", "dd", "blockquote"):
            now.indent.pop()
            now.mark = ""
        pre -= tag == "pre"
        if tag in APART:
            now.gap = max(now.gap, int(not (tag in ("ul", "ol") and numbers)))
    out[0].end_line()
    return "\n".join(out[0].lines)


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            texts = [lay_out(page.as_py() or "") for page in part.column("html")]
            kept = [c for c in batch.schema.names if c != "html"]
            yield pa.record_batch([*[part.column(c) for c in kept], pa.array(texts, pa.string())], [*kept, "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the column ``html`` by ``text``, the page's visible text; empty for a null page."""
    schema = pages.drop("html", "text").withColumn("text", F.lit("")).schema
    return pages.drop("text").mapInArrow(_extract, schema)
