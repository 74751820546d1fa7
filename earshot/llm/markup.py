"""HTML-to-text conversion that emits one line per text block, with blank lines between page sections."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary "
    "tbody td tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main menu nav section table".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())
_CONTENT_TAGS = ("article", "main")

# Keywords in an element's class, id or role that mark it as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe widget".split()
)

# Every alternative can terminate at the end of input, so malformed markup is never scanned twice.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)(?:>|\Z)
      | <[!?][^>]*(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Classes such as "has-sidebar" or "page-with-comments" describe what accompanies the content, not the element itself.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_LONG_DECIMAL_REFERENCE = re.compile(r"&#([0-9]{9,})")


class Line(NamedTuple):
    """A block's text, whether it is mostly link text, and whether it is inside an article or main element."""

    text: str = ""
    is_link: bool = False
    in_content: bool = False


class _Element(NamedTuple):
    tag: str
    is_furniture: bool
    in_content: bool


def _has_boilerplate_attributes(attributes: str) -> bool:
    for name, value in _ATTRIBUTE.findall(attributes.lower()):
        if name in ("class", "id", "role"):
            if not _BOILERPLATE_KEYWORDS.isdisjoint(
                re.findall("[a-z]+", _MODIFIER_CLASS.sub("", value))
            ):
                return True
        elif name == "hidden" or name == "style" and _INVISIBLE_STYLE.search(value):
            return True
    return False


def _unescape_html(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate long references to stay within Python's int parsing limit. Eight digits already exceed the Unicode range.
    return html.unescape(
        _LONG_DECIMAL_REFERENCE.sub(
            lambda match: "&#0" + match[1].lstrip("0")[:8], text
        )
    )


class _PageParser:
    """Tracks the completed lines, the text fragments of the current line and the stack of open elements."""

    def __init__(self, gap: int):
        self._gap = gap
        self.lines: list[Line] = []
        self._pieces: list[str] = []
        self._linked = 0
        self._open = [_Element("", False, False)]
        self._depths: Counter[str] = Counter()

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].is_furniture:
            self._pieces.append(text := _unescape_html(text))
            if self._depths["a"] and not self._depths["h1"]:
                self._linked += len(text.strip())

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(text, 3 * self._linked > 2 * len(text), self._open[-1].in_content)
            )
        self._pieces, self._linked = [], 0

    def add_tag(self, tag: str, attributes: str, is_closing: bool) -> None:
        is_block = tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            self.end_line()
        was_in_content = self._open[-1].in_content
        if is_closing:
            self._close(tag)
        else:
            self._start(tag, attributes, is_block)
        if was_in_content != self._open[-1].in_content:
            self.lines += [Line()] * self._gap
        elif tag in _CONTAINER_TAGS and not was_in_content:
            self.lines.append(Line())

    def _start(self, tag: str, attributes: str, is_block: bool) -> None:
        if is_block and tag != "br":
            self._close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        if (
            tag not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._enter(tag, attributes)

    def _enter(self, tag: str, attributes: str) -> None:
        parent = self._open[-1]
        is_boilerplate = tag not in ("html", "body", "main") and (
            parent.is_furniture
            or tag in _BOILERPLATE_TAGS
            or (tag == "header" and not parent.in_content)
            or _has_boilerplate_attributes(attributes)
        )
        self._open.append(
            _Element(tag, is_boilerplate, parent.in_content or tag in _CONTENT_TAGS)
        )
        self._depths[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its unclosed descendants."""
        while self._depths[tag]:
            closed_tag = self._open.pop().tag
            self._depths[closed_tag] -= 1
            if closed_tag == tag:
                break


def strip_markup(page: str, gap: int) -> list[Line]:
    """Return the page's lines with HTML entities decoded and whitespace collapsed, regardless of source formatting.

    Each layout container tag emits a blank line. An article or main element has no blank lines inside it and ``gap``
    blank lines on either side. Scripts, styles, hidden elements and anything marked as boilerplate (menus, ads,
    forms, comments and so on) are dropped.
    """
    parser, position = _PageParser(gap), 0
    for match in _MARKUP.finditer(page):
        parser.add_text(page[position : match.start()])
        position = match.end()
        if match["tag"]:
            parser.add_tag(
                match["tag"].lower(), match["attributes"], bool(match["closing"])
            )
    parser.add_text(page[position:])
    parser.end_line()
    return parser.lines
