"""Visible text of web pages, laid out as a reader sees it.

The tree builder closes elements whose end tags may be left out, and skips
what a browser doesn't show. Blocks stand on lines of their own, list items
carry their marks, and table cells line up in columns. Nothing is recursive,
so deeply nested pages are no problem.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head title script style template noscript iframe object canvas audio video datalist "
                   # parts of formulas and drawings that are not shown
                   "annotation annotation-xml desc defs metadata".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCKS = SPACED | frozenset("html body div section article aside header footer nav main address form fieldset li dt dd "
                            "figcaption details summary hr caption tr thead tbody tfoot center menu option".split())
# A start tag closes these open elements, as far as the nearest of the second group.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"})),
}
TABLE_TAGS = frozenset("table tr td th thead tbody tfoot caption".split())
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")


class Box:
    """The lines of one block while it is open."""

    def __init__(self, tag: str, pre: bool):
        self.tag, self.pre = tag, pre
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.rows: list[list[list[str]]] = []
        self.items = 0
        self.gap = False

    def end_line(self) -> None:
        """Move running text into lines of its own."""
        if self.inline:
            text = "".join(self.inline)
            self.inline = []
            lines = text.strip("\n").split("\n") if self.pre else [
                SPACE.sub(" ", part).strip(" ") for part in text.replace("\n", " ").split("\v")]
            while lines and not lines[-1].strip():
                lines.pop()
            if any(line.strip() for line in lines):
                self.add(lines, False)

    def add(self, lines: list[str], spaced: bool) -> None:
        if lines:
            if self.lines and (spaced or self.gap):
                self.lines.append("")
            self.lines += lines
            self.gap = spaced

    def table(self) -> list[str]:
        """Rows with their cells padded to the width of each column."""
        columns = max(map(len, self.rows), default=0)
        width = [max((len(line) for row in self.rows if c < len(row) for line in row[c]), default=0) for c in range(columns)]
        return ["  ".join((cell[i] if i < len(cell) else "").ljust(w) for cell, w in zip(row, width)).rstrip()
                for row in self.rows for i in range(max(map(len, row), default=0))]


class PageText(HTMLParser):
    """Builds the text of one page from its tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []  # element, and whether it is hidden
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where each kind of element is open
        self.boxes = [Box("page", False)]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self._close_near({"p"}, {"td", "th", "table", "button"})
        if self.open and self.open[-1][0] == "head" and tag in BLOCKS:
            self._close(len(self.open) - 1)
        if tag in CLOSES:
            self._close_near(*CLOSES[tag])
        hidden = bool(self.open and self.open[-1][1])
        if tag in VOID:
            if not hidden:
                self._void(tag, dict(attrs))
            return
        values = dict(attrs)
        hidden = hidden or tag in UNSEEN or "hidden" in values or bool(HIDDEN_STYLE.search(values.get("style") or ""))
        self.places[tag].append(len(self.open))
        self.open.append((tag, hidden))
        if not hidden and (tag in BLOCKS or tag in ("td", "th")):
            self.boxes[-1].end_line()
            self.boxes.append(Box(tag, tag == "pre" or self.boxes[-1].pre))
            if tag == "ol" and re.fullmatch(r"-?[0-9]{1,9}", values.get("start") or ""):
                self.boxes[-1].items = int(values["start"]) - 1

    def _void(self, tag: str, values: dict) -> None:
        box = self.boxes[-1]
        if tag == "br":
            box.inline.append("\n" if box.pre else "\v")
        elif tag == "hr":
            box.end_line()
        elif tag == "img" and values.get("alt"):
            box.inline.append(values["alt"])
        elif tag == "input" and values.get("type") in ("submit", "button", "reset") and values.get("value"):
            box.inline.append(values["value"])

    def handle_endtag(self, tag: str) -> None:
        nearest = self._nearest({tag})
        if nearest >= 0 and (tag in TABLE_TAGS or nearest > self._nearest({"table", "td", "th"})):
            self._close(nearest)

    def _nearest(self, tags: set[str]) -> int:
        """Where the innermost of the named elements is open; -1 if none is."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=-1)

    def _close_near(self, tags: set[str], until: set[str]) -> None:
        """Close the outermost of the named elements that is open inside the nearest of ``until``."""
        limit, found = self._nearest(until), []
        for tag in tags:
            places = self.places[tag]
            inside = bisect_right(places, limit)
            found += places[inside:inside + 1]
        if found:
            self._close(min(found))

    def _close(self, at: int) -> None:
        while len(self.open) > at:
            tag, hidden = self.open.pop()
            self.places[tag].pop()
            if not hidden and (tag in BLOCKS or tag in ("td", "th")):
                self._leave(self.boxes.pop())

    def _leave(self, box: Box) -> None:
        box.end_line()
        parent = self.boxes[-1]
        lines = box.lines
        if box.tag in ("td", "th"):
            row = next((b for b in reversed(self.boxes) if b.tag in ("tr", "table")), parent)
            if not row.rows or row.tag == "table":
                row.rows.append([])
            row.rows[-1].append(lines)
        elif box.tag in ("tr", "thead", "tbody", "tfoot"):
            parent.add(lines, False)
            parent.rows += box.rows
        elif box.tag == "table":
            parent.add(lines + box.table(), True)
        elif box.tag == "li":
            parent.items += 1
            mark = f"{parent.items}. " if parent.tag == "ol" else "- "
            parent.add([(mark if i == 0 else " " * len(mark)) + line for i, line in enumerate(lines)], False)
        else:
            if box.rows:
                lines = lines + box.table()
            parent.add(["  " + line for line in lines] if box.tag in ("dd", "blockquote") else lines,
                       box.tag in SPACED and not (box.tag in ("ul", "ol") and parent.tag == "li"))

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.boxes[-1].inline.append(data)

    def text(self) -> str:
        self.close()
        self._close(0)
        page = self.boxes[0]
        page.end_line()
        return "\n".join(page.lines + page.table())


def visible_text(html: str | None) -> str | None:
    """The text a reader of the page sees; NULL stays NULL."""
    if html is None:
        return None
    page = PageText()
    page.feed(html)
    return page.text()


def rendered(html: str | Column) -> Column:
    """The visible text of a column of pages."""
    @F.pandas_udf("string")
    def render(pages: pd.Series) -> pd.Series:
        return pages.map(visible_text)
    return render(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address and visible text."""
    return spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", rendered("html").alias("text"))
