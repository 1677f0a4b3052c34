"""Render an element tree as plain text, omitting content that a browser would not display."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple
from unicodedata import combining, east_asian_width

from modelmill.llm.pages.styles import Cascade
from modelmill.llm.pages.tree import BLOCKS, CELLS, LISTS, PARAGRAPHS, Element

# Elements that browsers do not render, or whose content is only a fallback.
UNRENDERED_TAGS = set(
    """script style title template noscript iframe noembed noframes datalist rp audio video canvas colgroup
    defs desc metadata symbol""".split()
)
PREFORMATTED_TAGS = {"pre", "listing", "xmp", "plaintext", "textarea"}
INPUTS_WITH_TEXT = {
    "text",
    "search",
    "email",
    "url",
    "tel",
    "number",
    "submit",
    "reset",
    "button",
}
LIST_TYPES = {
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}
ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)
NON_LATIN = re.compile(r"[^\x00-\u02ff]")
COLLAPSIBLE_WHITE_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")

# Limit padding so that a malicious page cannot expand into gigabytes of spaces. Text is never truncated.
MAX_INDENT = 60
MAX_COLUMN_WIDTH = 80
MAX_TABLE_WIDTH = 400
MAX_COLUMN_SPAN = 64
COLUMN_GAP = 2
# Each nesting level copies the lines it contains, so tables beyond this depth are rendered as plain rows.
MAX_TABLE_DEPTH = 12
TABLE_FALLBACK_TAGS = {"table": "div", "tr": "div", "td": "text", "th": "text"}


class _TextFlow:
    """Buffer that accumulates rendered text line by line."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.indent = 0
        self.marker = ""
        self.wants_space = False
        self.wants_blank_line = False

    def write(self, text: str) -> None:
        """Append inline text, collapsing consecutive whitespace into a single space."""
        text = COLLAPSIBLE_WHITE_SPACE.sub(" ", text)
        self.wants_space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self.put(stripped)
            self.wants_space = text.endswith(" ")

    def put(self, text: str) -> None:
        """Append text verbatim."""
        if not self.line:
            if self.wants_blank_line and self.lines and self.lines[-1]:
                self.lines.append("")
            self.line.append(self.marker.rjust(min(self.indent, MAX_INDENT)))
        elif self.wants_space:
            self.line.append(" ")
        self.line.append(text)
        self.marker, self.wants_space, self.wants_blank_line = "", False, False

    def put_lines(self, lines: Iterable[str]) -> None:
        for line_index, line in enumerate(lines):
            if line_index:
                self.put("")
                self.end_line()
            if line:
                self.put(line)

    def end_line(self, blank_line: bool = False) -> None:
        if self.line:
            self.lines.append("".join(self.line).rstrip(" "))
        self.line = []
        self.wants_blank_line |= blank_line


class _Cell(NamedTuple):
    lines: list[str]
    n_columns: int
    n_rows: int


class _Context(NamedTuple):
    """Layout state that an element inherits from its parent."""

    flow: _TextFlow
    cascade: Cascade
    is_visible: bool = True
    is_preformatted: bool = False
    numbering: list[int] | None = (
        None  # [next number, step] for ordered lists; empty for unordered lists.
    )
    list_style: str = ""
    rows: list[list[_Cell]] | None = None
    table_depth: int = 0


def render(root: Element, style_sheets: Iterable[str]) -> str:
    """Return the visible text of a tree. Uses an explicit stack of generators to avoid the recursion limit."""
    flow, cascade = _TextFlow(), Cascade(style_sheets)
    stack = [_lay_out(root, _Context(flow, cascade))]
    while stack:
        if child := next(stack[-1], None):
            stack.append(child)
        else:
            stack.pop()
            cascade.leave()
    flow.end_line()
    return "\n".join(flow.lines).strip("\n")


def _lay_out(element: Element, context: _Context) -> Iterator[Iterator]:
    tag, attributes, flow = element.tag, element.attributes, context.flow
    style = context.cascade.enter(element)
    if tag in ("html", "body"):
        # Ignore root styles: pages hide their entire content only until their scripts have loaded.
        style = {}
    elif _is_removed(element, style):
        return
    if tag == "table":
        context = context._replace(table_depth=context.table_depth + 1)
    if context.table_depth > MAX_TABLE_DEPTH and tag in TABLE_FALLBACK_TAGS:
        element = Element(tag := TABLE_FALLBACK_TAGS[tag], attributes, element.children)
    child_context = _inherit_context(element, style, context)
    display = style.get("display", "block" if tag in BLOCKS else "inline")
    is_block = (
        display in ("block", "flex", "grid", "list-item", "table", "table-row")
        or tag == "table"
    )
    needs_blank_line = tag in PARAGRAPHS and not (
        tag in LISTS and context.numbering is not None
    )
    marker = (
        _list_marker(element, child_context)
        if tag == "li" and is_block and child_context.is_visible
        else ""
    )
    indent = len(marker) or 2 * (tag in ("blockquote", "dd"))

    def add_separator() -> None:
        if is_block:
            flow.end_line(needs_blank_line)
        flow.wants_space |= (
            tag in ("li", "option", "button", "input", "textarea", "text")
            or display == "table-cell"
        )

    add_separator()
    flow.indent += indent
    flow.marker += marker
    if tag == "br":
        flow.put_lines(["", ""])
    for child in _visible_children(element):
        if isinstance(child, Element):
            yield _lay_out(child, child_context)
        elif child_context.is_visible and child_context.is_preformatted:
            child_context.flow.put_lines(child.split("\n"))
        else:
            child_context.flow.write(child if child_context.is_visible else " ")
    if tag in CELLS:
        child_context.flow.end_line()
        n_columns, n_rows = (
            max(1, _parse_int(attributes.get(name), 1))
            for name in ("colspan", "rowspan")
        )
        context.rows[-1].append(
            _Cell(child_context.flow.lines, min(n_columns, MAX_COLUMN_SPAN), n_rows)
        )
    elif tag == "table":
        flow.end_line()
        flow.put_lines(_align_table_rows(child_context.rows))
    flow.indent -= indent
    flow.marker = flow.marker.removesuffix(marker)
    add_separator()


def _inherit_context(
    element: Element, style: dict[str, str], context: _Context
) -> _Context:
    tag, overrides = element.tag, {}
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        overrides["is_visible"] = style["visibility"] == "visible"
    if tag in PREFORMATTED_TAGS or "white-space" in style:
        overrides["is_preformatted"] = style.get("white-space", "pre").startswith("pre")
    if tag in LISTS or "list-style" in style:
        overrides["list_style"] = style.get(
            "list-style", LIST_TYPES.get(element.attributes.get("type"), "")
        )
    if tag == "ol":
        is_reversed = "reversed" in element.attributes
        default_start = (
            sum(getattr(child, "tag", "") == "li" for child in element.children)
            if is_reversed
            else 1
        )
        overrides["numbering"] = [
            _parse_int(element.attributes.get("start"), default_start),
            -1 if is_reversed else 1,
        ]
    elif tag in LISTS:
        overrides["numbering"] = []
    elif tag == "table":
        overrides["rows"] = []
    elif tag == "tr":
        context.rows.append([])
    elif tag in CELLS:
        overrides |= {"flow": _TextFlow(), "numbering": None}
    return context._replace(**overrides) if overrides else context


def _is_removed(element: Element, style: dict[str, str]) -> bool:
    is_hidden = "hidden" in element.attributes or (
        element.tag == "dialog" and "open" not in element.attributes
    )
    display = style.get("display", "none" if is_hidden else "")
    return (
        element.tag in UNRENDERED_TAGS
        or display == "none"
        or not style.get("opacity", "1").strip("0.")
    )


def _visible_children(element: Element) -> list[Element | str]:
    tag = element.tag
    attributes = element.attributes
    children = element.children
    if tag == "details" and "open" not in attributes:
        return [child for child in children if getattr(child, "tag", "") == "summary"][
            :1
        ]
    if tag == "input" and attributes.get("type", "text").lower() in INPUTS_WITH_TEXT:
        return [attributes.get("value") or attributes.get("placeholder", "")]
    if tag in PREFORMATTED_TAGS and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _list_marker(item: Element, context: _Context) -> str:
    marker = "- "
    if numbering := context.numbering:
        number = _parse_int(item.attributes.get("value"), numbering[0])
        numbering[0] = number + numbering[1]
        marker = f"{_format_list_number(number, context.list_style)}. "
    return "" if context.list_style == "none" else marker


def _format_list_number(number: int, list_style: str) -> str:
    """Format a list item number as letters or Roman numerals according to the style, falling back to decimal."""
    case, _, system = list_style.partition("-")
    letters, remaining = "", number
    if system == "roman" and 0 < number < 4000:
        for numeral, value in ROMAN_NUMERALS.items():
            letters = letters + numeral * (remaining // value)
            remaining = remaining % value
    while system in ("alpha", "latin") and remaining > 0:
        remaining, letter_index = divmod(remaining - 1, 26)
        letters = chr(ord("a") + letter_index) + letters
    return (letters.upper() if case == "upper" else letters) or str(number)


def _align_table_rows(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield the lines of a table, padded so that the cells in each column are left-aligned."""
    occupied_until = defaultdict(int)
    widths = defaultdict(int)
    positioned_rows = [[] for _ in rows]
    for index, cells in enumerate(rows):
        column = 0
        for cell in cells:
            while column < MAX_TABLE_WIDTH and occupied_until[column] > index:
                column += 1
            columns = range(column, column + cell.n_columns)
            occupied_until.update(dict.fromkeys(columns, index + cell.n_rows))
            positioned_rows[index].append((columns, cell.lines))
            column = columns.stop
    nonempty_cells = [
        (columns, lines)
        for cells in positioned_rows
        for columns, lines in cells
        if lines
    ]
    for columns, lines in sorted(nonempty_cells, key=lambda cell: len(cell[0])):
        required_width = (
            min(max(map(_display_width, lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
        )
        widths[columns[-1]] += max(
            0, required_width - sum(widths[column] for column in columns)
        )
    offsets = list(
        accumulate(
            (widths[column] for column in range(max(occupied_until, default=0))),
            initial=0,
        )
    )

    for cells in positioned_rows:
        parts = defaultdict(list)
        lengths = defaultdict(int)
        for columns, lines in cells:
            for index, line in enumerate(lines):
                padding = min(offsets[columns[0]], MAX_TABLE_WIDTH) - lengths[index]
                parts[index].append(
                    " " * max(padding, COLUMN_GAP if lengths[index] else 0) + line
                )
                lengths[index] += _display_width(parts[index][-1])
        yield from map("".join, parts.values())


def _display_width(line: str) -> int:
    """Return the monospace width of a line, counting wide characters as two and combining characters as zero."""
    non_latin_chars = NON_LATIN.findall(line)
    return len(line) + sum(
        -1 if combining(char) else east_asian_width(char) in ("W", "F")
        for char in non_latin_chars
    )


def _parse_int(value: str | None, default: int) -> int:
    match = re.match(r" *(-?[0-9]{1,9})", value or "")
    return int(match[1]) if match else default
