"""Visible text of web pages, laid out as a browser would show it.

A page is read into a tree with the rules that HTML has for tags that authors leave out,
invisible parts are skipped, and the rest is written as plain text: blocks on lines of
their own, paragraphs and headings apart, list items with their bullet or number, and
table cells in aligned columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kardia.llm.staging import start_python

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that show nothing, and those whose content is not markup.
HIDDEN = frozenset("head script style template noscript title datalist iframe object audio video canvas".split())
# Parts of formulas and drawings that are not shown.
DRAWN = frozenset(["svg", "math"])
NOT_DRAWN = frozenset("annotation annotation-xml defs desc metadata symbol clippath mask pattern marker".split())
RAW = frozenset("script style textarea title iframe noscript xmp".split())
# Blocks with a blank line around them, and blocks that only start and end a line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure".split())
LINES = frozenset(
    "address article aside body center details dialog div dd dt fieldset figcaption footer form header hgroup html "
    "hr legend li main menu nav option section summary tr caption".split()
)
# A start tag ends an open element of the first set, unless one of the second stands between.
_LIST, _CELL = frozenset(["ul", "ol", "menu", "table", "td", "th"]), frozenset(["table"])
_ENDS = {
    "li": (frozenset(["li"]), _LIST),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl", "table"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl", "table"])),
    "option": (frozenset(["option"]), frozenset(["select"])),
    "optgroup": (frozenset(["option", "optgroup"]), frozenset(["select"])),
    "td": (frozenset(["td", "th", "caption"]), _CELL),
    "th": (frozenset(["td", "th", "caption"]), _CELL),
    "tr": (frozenset(["tr", "caption"]), _CELL),
} | dict.fromkeys(["thead", "tbody", "tfoot"], (frozenset(["thead", "tbody", "tfoot", "caption"]), _CELL))
_PARAGRAPH = (frozenset(["p"]), frozenset(["table", "td", "th", "caption", "button", "html"]))
_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_VALUE_OR_END = re.compile(r"=\s*[\"']|>")
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_BLANKS = re.compile(r"[ \t\n\r\f]+")
DEEPEST, WIDEST_COLUMN, MOST_COLUMNS = 200, 40, 100


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    def visible(self) -> bool:
        if self.tag in HIDDEN or "hidden" in self.attributes or self.tag == "dialog" and "open" not in self.attributes:
            return False
        return not _UNSEEN.search(self.attributes.get("style", ""))


def parse(html: str) -> Element:
    """The page as a tree.  Markup that breaks off ends the page, as in a browser."""
    root = Element("html")
    stack, too_deep = [root], Counter()

    def close(names: frozenset[str], limits: frozenset[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in names:
                del stack[i:]
                return
            if stack[i].tag in limits:
                return

    at, size = 0, len(html)
    while at < size:
        start = html.find("<", at)
        start = size if start < 0 else start
        if start > at:
            stack[-1].children.append(unescape(html[at:start]))
        if start == size:
            break
        following = html[start + 1 : start + 2]
        if following in ("!", "?"):
            comment = html.startswith("<!--", start)
            end = html.find("-->" if comment else ">", start + 2)
            if end < 0:
                break
            at = end + (3 if comment else 1)
            continue
        if not (following.isascii() and following.isalpha()) and following != "/":
            stack[-1].children.append("<")
            at = start + 1
            continue
        end = _tag_end(html, start)
        if end < 0:
            break
        found = _NAME.match(html, start)
        at = end + 1
        if not found:
            continue
        ends, tag = found[1], found[2].lower()
        if ends:
            if too_deep[tag]:
                too_deep[tag] -= 1
            elif tag == "br":
                stack[-1].children.append(Element("br"))
            else:
                close(frozenset([tag]), frozenset() if tag == "table" else _CELL)
            continue
        if tag in SPACED or tag in LINES and tag not in ("option", "tr", "caption"):
            close(*_PARAGRAPH)
        if tag in _ENDS:
            close(*_ENDS[tag])
        pairs = _ATTRIBUTE.findall(html, found.end(), end)
        element = Element(tag, {k.lower(): unescape(v.strip("\"'")) for k, v in pairs} if pairs else {})
        if (tag in NOT_DRAWN or tag == "text" or html[end - 1] == "/" and tag not in VOID) and any(e.tag in DRAWN for e in stack):
            if html[end - 1] == "/":
                continue  # in formulas and drawings, such an element is empty
            if tag == "text":
                stack[-1].children.append(" ")  # labels stand apart
            else:
                element.attributes = {"hidden": ""}
        if tag in RAW:
            last = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(html, at)
            if tag in ("textarea", "xmp"):
                element.children.append(html[at : last.start() if last else size])
            stack[-1].children.append(element)
            if not last:
                break
            at = html.find(">", last.end()) + 1 or size
            continue
        stack[-1].children.append(element)
        if tag not in VOID:
            if len(stack) < DEEPEST:
                stack.append(element)
            else:
                too_deep[tag] += 1
    return root


def _tag_end(html: str, start: int) -> int:
    """Where the tag's closing bracket stands, past quoted values; -1 without one."""
    at = start
    while found := _VALUE_OR_END.search(html, at):
        if found[0] == ">":
            return found.start()
        at = html.find(found[0][-1], found.end()) + 1
        if not at:
            return -1
    return -1


class Page:
    """Plain text with the spacing that blocks ask for."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.gap, self.space, self.indent, self.mark = 0, False, "", ""

    def block(self, lines: int) -> None:
        self.gap, self.space = max(self.gap, lines), False

    def write(self, text: str) -> None:
        if self.parts and self.gap:
            self.parts.append("\n" * self.gap)
        if self.gap or not self.parts:
            self.parts.append(self.indent[: len(self.indent) - len(self.mark)] + self.mark)
            self.mark = ""
        elif self.space:
            self.parts.append(" ")
        self.parts.append(text)
        self.gap, self.space = 0, False

    def flow(self, text: str) -> None:
        words = _BLANKS.sub(" ", text)
        if words[:1] == " " and not self.gap:
            self.space = True
        if core := words.strip(" "):
            self.write(core)
            self.space = words[-1] == " "

    def text(self) -> str:
        return "".join(self.parts)


def render(element: Element, page: Page, kept: bool = False) -> None:
    """Write what is visible of the element; ``kept``: white space counts, as in <pre>."""
    number = 0
    for child in element.children:
        if isinstance(child, str):
            if not kept:
                page.flow(child)
                continue
            for i, line in enumerate(child.split("\n")):
                if i:
                    page.gap += 1
                if line.strip():
                    page.write(line.rstrip())
            continue
        tag = child.tag
        if not child.visible():
            continue
        if tag == "br":
            page.gap, page.space = page.gap + 1 if page.gap < 2 else page.gap, False
            continue
        around = 2 if tag in SPACED else 1 if tag in LINES else 0
        if around == 2 and tag in ("ul", "ol") and page.indent:
            around = 1  # a list inside a list
        if around:
            page.block(around)
        if tag == "table":
            _render_table(child, page)
        elif tag == "li":
            number += 1
            outer = page.indent, page.mark
            page.mark = f"{number}. " if element.tag == "ol" else "- "
            page.indent += " " * len(page.mark)
            render(child, page, kept)
            page.indent, page.mark = outer
        else:
            render(child, page, kept or tag in ("pre", "textarea"))
        if around:
            page.block(around)


def _rows(table: Element) -> Iterator[Element]:
    for child in table.children:
        if isinstance(child, Element) and child.visible():
            if child.tag in ("thead", "tbody", "tfoot"):
                yield from _rows(child)
            else:
                yield child


def _render_table(table: Element, page: Page) -> None:
    grid: list[list[str] | str] = []
    for row in _rows(table):
        cells: list[str] = []
        for cell in row.children if row.tag == "tr" else [row]:
            inner = Page()
            if isinstance(cell, str):
                if cell.strip():
                    cells.append(cell.strip())
                continue
            if not cell.visible():
                continue
            render(cell, inner)
            cells.append(inner.text())
            span = cell.attributes.get("colspan", "")
            cells += [""] * (min(int(span), MOST_COLUMNS) - 1 if span.isdecimal() and len(span) < 5 else 0)
        grid.append(cells)
    for stray in table.children:
        if isinstance(stray, str) and stray.strip():
            page.flow(stray)
            page.block(1)
    # Long cells do not widen their column: nothing is padded by more than WIDEST_COLUMN.
    widths: dict[int, int] = {}
    for cells in grid:
        for i, text in enumerate(cells):
            if len(text) <= WIDEST_COLUMN and "\n" not in text:
                widths[i] = max(widths.get(i, 0), len(text))
    for cells in grid:
        line = "  ".join(text.ljust(widths.get(i, 0)) for i, text in enumerate(cells)).rstrip()
        for part in line.split("\n"):
            if part.strip():
                page.write(part)
                page.block(1)


def page_text(html: str | None) -> str:
    """The visible text of a page; empty for null and for pages that show nothing."""
    page = Page()
    if html:
        render(parse(html), page)
    return page.text()


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the visible text of column ``html`` in place of the column."""
    start_python(pages.sparkSession)
    to_text = F.pandas_udf(lambda column: pd.Series([page_text(h) for h in column], dtype=object), "string")
    others = [c for c in pages.columns if c not in (html, into)]
    return pages.select(*others, to_text(F.col(html)).alias(into))
