"""Parse possibly malformed HTML into an element tree, inserting implied start and end tags.

The parser follows the HTML standard where it affects visibility or line breaks, and runs in linear time.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

# Element categories from the HTML standard.
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
LISTS = ("ul", "ol", "menu", "dir")
CELLS = ("td", "th")
ROW_GROUPS = ("thead", "tbody", "tfoot")
TABLE_PARTS = {"caption", "colgroup", "tr", *ROW_GROUPS, *CELLS}
PARAGRAPHS = {
    "p",
    "blockquote",
    "pre",
    "listing",
    "xmp",
    "plaintext",
    "dl",
    "table",
    "figure",
    "hr",
    *HEADINGS,
    *LISTS,
}
BLOCKS = PARAGRAPHS | set(
    """address article aside caption center dd details dialog div dt fieldset figcaption footer form header hgroup
    legend li main nav search section summary""".split()
)
SCOPES = {
    "table",
    "caption",
    "template",
    "button",
    "object",
    "marquee",
    "applet",
    "select",
    *CELLS,
}
VOID = set(
    "area base br col embed frame hr img input keygen link meta param source track wbr".split()
)
RAW_TEXT = set(
    "script style textarea title xmp iframe noembed noframes noscript plaintext".split()
)

# Maps a start tag to (tags it closes, boundaries). The nearest open match is closed unless a boundary lies between.
IMPLIED_END_TAGS = {
    "li": (("li",), (*LISTS, "#scope")),
    "dt": (("dt", "dd"), ("dl", "#scope")),
    "dd": (("dt", "dd"), ("dl", "#scope")),
    "rt": (("rt", "rp"), ("ruby",)),
    "rp": (("rt", "rp"), ("ruby",)),
    "option": (("option",), ("#scope",)),
    "optgroup": (("optgroup",), ("#scope",)),
    "table": (("table",), ("caption", "template", *CELLS)),
    "a": (("a",), ("#block", "#scope")),
    **dict.fromkeys(HEADINGS, (HEADINGS, ("#block", "#scope"))),
}

MARKUP = re.compile(
    r"""<(?: !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | (?P<closing>/?) (?P<tag>[A-Za-z][^\s/>]*+)
             (?P<attributes>(?: [^>=]++ | = \s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+) >?
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in RAW_TEXT
}
LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    has_ended: bool = False


def parse(markup: str) -> tuple[Element, list[str]]:
    """Return the root element and the page's stylesheets that apply to screen media."""
    builder = _TreeBuilder()
    stylesheets = []
    position = 0
    while match := MARKUP.search(markup, position):
        builder.add_text(_unescape(markup[position : match.start()]))
        position = match.end()
        tag = (match["tag"] or "").lower()
        if match["closing"]:
            builder.end(tag)
        elif tag:
            pairs = reversed(ATTRIBUTE.findall(match["attributes"]))
            attributes = {
                name.lower(): _unescape("".join(values)) for name, *values in pairs
            }
            builder.start(Element(tag, attributes))
            if (
                match["attributes"].endswith("/")
                and builder.nearest("svg", "math")
                and tag not in VOID
            ):
                builder.end(tag)
            elif tag in RAW_TEXT:
                end_tag = RAW_TEXT_ENDS[tag].search(markup, position)
                content = markup[position : end_tag.start() if end_tag else None]
                builder.add_text(
                    _unescape(content) if tag in ("title", "textarea") else content
                )
                position += len(content)
                if tag == "style" and attributes.get("media", "").lower() in (
                    "",
                    "all",
                    "screen",
                ):
                    stylesheets.append(content)
    builder.add_text(_unescape(markup[position:]))
    return builder.outer["html"], stylesheets


class _TreeBuilder:
    """Tracks the stack of open elements and the depths at which each tag and category is open."""

    def __init__(self) -> None:
        body = Element("body")
        # Head content is hidden anyway, and any other content closes the head, so everything goes into the body.
        self.outer = {
            "html": Element("html", children=[body]),
            "head": Element("head"),
            "body": body,
        }
        self.stack = [body]
        self.depths = defaultdict(list)

    def nearest(self, *names: str) -> int:
        """Return the depth of the innermost open element matching any of ``names``, or 0 if there is none."""
        return max(
            [depths[-1] for name in names if (depths := self.depths[name])], default=0
        )

    def add_text(self, text: str) -> None:
        if text:
            self.stack[-1].children.append(text)

    def start(self, element: Element) -> None:
        tag = element.tag
        if tag in self.outer:
            for name, value in element.attributes.items():
                self.outer[tag].attributes.setdefault(name, value)
            return
        if tag in BLOCKS:
            self._end_unless_shielded(("p",), ("#scope",))
        if tag in IMPLIED_END_TAGS:
            self._end_unless_shielded(*IMPLIED_END_TAGS[tag])
        if tag in TABLE_PARTS:
            if not self.nearest("table", "template"):
                self.start(Element("table"))
            if tag in CELLS and self.nearest("tr") < self.nearest("table", "template"):
                self.start(Element("tr"))
            parents = ("tr",) if tag in CELLS else ROW_GROUPS if tag == "tr" else ()
            self._close_from(self.nearest("table", "template", *parents) + 1)
        self.stack[-1].children.append(element)
        if tag not in VOID:
            for name in _tag_and_categories(tag):
                self.depths[name].append(len(self.stack))
            self.stack.append(element)

    def end(self, tag: str) -> None:
        depth = self.nearest(*HEADINGS) if tag in HEADINGS else self.nearest(tag)
        is_table_tag = tag == "table" or tag in TABLE_PARTS
        boundaries = (
            ()
            if tag == "template"
            else ("table", "template") if is_table_tag else ("#scope",)
        )
        if not depth or depth < self.nearest(*boundaries):
            if tag in ("p", "br"):
                self.stack[-1].children.append(Element(tag))
        elif (
            is_table_tag
            or tag in BLOCKS
            or tag in SCOPES
            or depth > self.nearest("#block")
        ):
            self._close_from(depth)
        else:
            # An inline end tag cannot close a nested block, so defer it until the block closes.
            self.stack[depth].has_ended = True

    def _end_unless_shielded(
        self, names: tuple[str, ...], boundaries: tuple[str, ...]
    ) -> None:
        if (depth := self.nearest(*names)) and depth >= self.nearest(*boundaries):
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self.stack) > depth or self.stack[-1].has_ended:
            for name in _tag_and_categories(self.stack.pop().tag):
                self.depths[name].pop()


def _tag_and_categories(tag: str) -> list[str]:
    return [tag] + ["#block"] * (tag in BLOCKS) + ["#scope"] * (tag in SCOPES)


def _unescape(text: str) -> str:
    """Decode character references. Python rejects huge numbers, so truncate to eight digits (still out of range)."""
    return html.unescape(LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
