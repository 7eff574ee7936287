"""HTML extraction: all visible text of a page, laid out as a browser shows it.

A tree builder closes tags that the markup leaves open (paragraphs, list items,
table parts, the head), then a renderer walks the tree.  Blocks start new
lines, paragraphs, headings, lists and tables keep a blank line around them,
list items get their bullets or numbers, and table cells are padded to columns,
also beside and below cells that span several.  Scripts, styles, the head and
everything hidden by attribute or inline style are left out, but for parts that
a hidden element makes visible again; navigation and footers are visible text
and stay.

Edge cases: null, empty and text-free pages give an empty text; plain text
without tags is kept; markup nested thousands deep is fine; repeated rows are
rendered separately; an empty table gives no rows.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style template noscript title iframe object svg audio video datalist".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr fieldset".split())
BLOCKS = SPACED | frozenset(
    "html body div section article aside header footer nav main form address li dt dd tr td th caption thead tbody "
    "tfoot figcaption details summary option legend".split())
#: For a start tag: open tags that it ends, and the tags beyond which it ends nothing.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}), **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr"}, {"table"})),
}
PARAGRAPH_ENDS = BLOCKS - {"td", "th", "tr", "html", "body", "caption", "thead", "tbody", "tfoot", "option"}
CELLS = ("td", "th")
#: Columns wider than this are not padded.
WIDEST = 60
_REMOVED = re.compile(r"(?<![\w-])display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"(?<![\w-])visibility\s*:\s*(visible|hidden|collapse)", re.I)
_NUMBER = re.compile(r"\s*([+-]?[0-9]{1,9})")
_SPACE = re.compile(r"[ \t\n\f\r]+")


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children = tag, attributes, []

    def rendered(self) -> bool:
        own = self.attributes
        return self.tag not in UNSEEN and "hidden" not in own and not _REMOVED.search(own.get("style") or "")

    def visible(self, around: bool) -> bool:
        """Whether its text shows, inside an element whose text does or doesn't."""
        found = _VISIBILITY.findall(self.attributes.get("style") or "")
        return found[-1].lower() == "visible" if found else around

    def number(self, name: str, default: int) -> int:
        found = _NUMBER.match(self.attributes.get(name) or "")
        return int(found[1]) if found else default


class TreeBuilder(HTMLParser):
    """Builds a tree from markup that may leave tags open or close them twice."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.stack = [self.root]
        self.open = Counter()

    def _close(self, tags: set[str], beyond: set[str]) -> None:
        if not any(self.open[t] for t in tags):
            return
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag in tags:
                for node in self.stack[depth:]:
                    self.open[node.tag] -= 1
                del self.stack[depth:]
                return
            if self.stack[depth].tag in beyond:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._close({"head"}, set())
        if tag in PARAGRAPH_ENDS:
            self._close({"p"}, {"td", "th", "button", "table"})
        if tag in IMPLIED:
            self._close(*IMPLIED[tag])
        node = Node(tag, dict(attrs))
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, set() if tag == "table" or tag not in BLOCKS else {"table"} - {tag})

    def handle_data(self, data: str) -> None:
        if self.stack[-1].tag == "head" and data.strip():
            self._close({"head"}, set())
        self.stack[-1].children.append(data)


class Sheet:
    """Lines of text with pending spacing."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.blank = False

    def write(self, text: str) -> None:
        text = _SPACE.sub(" ", text)
        if not self.line or self.line[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self.line.append(text)

    def end_line(self, keep: bool = False) -> None:
        text = "".join(self.line).rstrip(" ")
        self.line = []
        if text or keep:
            self.add([text])

    def add(self, lines: list[str]) -> None:
        if self.blank and self.lines and self.lines[-1]:
            self.lines.append("")
        self.blank = False
        self.lines += lines

    def finished(self) -> list[str]:
        self.end_line()
        return self.lines


@dataclass
class Cell:
    lines: list[str]
    columns: int = 1
    rows: int = 1


def placed(rows: list[list[Cell]]) -> list[list[tuple[int, Cell]]]:
    """First column of every cell, beside the cells that reach down from rows above."""
    found, above = [], {}
    for row in rows:
        at, here = 0, []
        for cell in row:
            while at in above:
                at = above[at][0]
            here.append((at, cell))
            at += cell.columns
        above = {begin: (end, left - 1) for begin, (end, left) in above.items() if left > 1}
        above |= {begin: (begin + cell.columns, cell.rows - 1) for begin, cell in here if cell.rows > 1}
        found.append(here)
    return found


def table_lines(rows: list[list[Cell]]) -> list[str]:
    """Rows of cells padded to columns."""
    grid = placed(rows)
    starts = sorted({at for row in grid for at, _ in row})
    spans = [[(bisect_left(starts, at), bisect_left(starts, at + cell.columns), cell.lines) for at, cell in row] for row in grid]
    widths = [0] * len(starts)
    for first, end, lines in (s for row in spans for s in row if s[1] - s[0] == 1):
        widths[first] = max([widths[first], *map(len, lines)])
    for first, end, lines in (s for row in spans for s in row if s[1] - s[0] > 1):
        wider = widths[end - 1] + max(map(len, lines), default=0) - sum(widths[first:end]) - 2 * (end - first - 1)
        if widths[end - 1] < wider <= WIDEST:
            widths[end - 1] = wider
    widths = [w if w <= WIDEST else 0 for w in widths]
    found = []
    for row in spans:
        for k in range(max((len(lines) for _, _, lines in row), default=0)):
            parts, at = [], 0
            for first, end, lines in row:
                parts += [" " * w for w in widths[at:first]]
                parts.append((lines[k] if k < len(lines) else "").ljust(sum(widths[first:end]) + 2 * (end - first - 1)))
                at = end
            found.append("  ".join(parts).rstrip())
    return found


def visible_text(html: str | None) -> str:
    """All visible text of a page with its layout."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    sheets, tables, numbers = [Sheet()], [], []
    walk: list[tuple[Node | str, bool]] = [(builder.root, False)]
    preserved, shown = 0, [True]
    while walk:
        node, leaving = walk.pop()
        sheet = sheets[-1]
        if isinstance(node, str):
            if not shown[-1]:
                continue
            if preserved:
                first, *rest = node.split("\n")
                sheet.line.append(first)
                for line in rest:
                    sheet.end_line(keep=True)
                    sheet.line.append(line)
            else:
                sheet.write(node)
            continue
        tag = node.tag
        if not leaving:
            if not node.rendered():
                continue
            if tag == "br":
                if shown[-1]:
                    sheet.end_line(keep=True)
                continue
            shown.append(node.visible(shown[-1]))
            if tag in BLOCKS:
                sheet.end_line()
                sheet.blank |= tag in SPACED
            preserved += tag == "pre"
            if tag in ("ul", "ol"):
                numbers.append(node.number("start", 1) - 1 if tag == "ol" else None)
                sheet.blank &= len(numbers) == 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            if tag == "li" or tag in CELLS and tables:
                sheets.append(Sheet())
            walk.append((node, True))
            walk += [(child, False) for child in reversed(node.children)]
            continue
        shown.pop()
        if tag == "li" or tag in CELLS and tables:
            lines = sheets.pop().finished()
            sheet = sheets[-1]
            if tag == "li":
                mark = "- "
                if numbers and numbers[-1] is not None:
                    numbers[-1] = node.number("value", numbers[-1] + 1)
                    mark = f"{numbers[-1]}. "
                if lines:
                    sheet.add([(mark if not i else " " * len(mark)) + x if x else "" for i, x in enumerate(lines)])
            else:
                if not tables[-1]:
                    tables[-1].append([])
                columns, below = (max(1, min(node.number(n, 1), 1000)) for n in ("colspan", "rowspan"))
                tables[-1][-1].append(Cell(lines, columns, below))
        elif tag in BLOCKS:
            sheet.end_line()
        preserved -= tag == "pre"
        if tag in ("ul", "ol"):
            numbers.pop()
            sheet.blank |= not numbers
        elif tag == "table" and (lines := table_lines(tables.pop())):
            sheet.add(lines)
        sheet.blank |= tag in SPACED and tag not in ("ul", "ol")
    return "\n".join(sheets[0].finished()).strip("\n")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id`` and visible ``text`` of every page."""

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "text": [visible_text(h) for h in batch["html"]]})

    return pages.select("page_id", "html").mapInPandas(render, "page_id long, text string")
