"""Parse an HTML page into visible text blocks, each with its position in the element tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Tag names grouped by how they are rendered.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (?P<raw>{_RAW_TEXT_TAGS})(?=[\s/>])[^>]*+(?<!/)>
              (?P<raw_text>.*?)(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
            | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
              (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
            | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Numeric references this long are not valid code points and can exceed Python's int parsing limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element and the range of text blocks it contains.

    ``names`` holds its class, id and role attributes. ``box`` is the nearest enclosing block-level
    element, which may be the element itself.
    """

    tag: str
    parent: Element | None = None
    names: str = ""
    depth: int = 0
    unseen: bool = False
    linked: bool = False
    box: Element | None = None
    first_block: int = 0
    stop_block: int = 0

    @property
    def n_blocks(self) -> int:
        """The number of text blocks in this element."""
        return self.stop_block - self.first_block


@dataclass
class Block:
    """Text between two block-level tags. ``element`` is the innermost element containing it all."""

    text: str
    link_chars: int
    element: Element


class Page:
    """A leniently parsed HTML page with its title, elements and text blocks in document order."""

    def __init__(self, html: str):
        self.title = ""
        self.blocks: list[Block] = []
        self._top = Element("")
        self._top.box = self._top
        self.elements = [self._top]
        self._open: Counter[str] = Counter()
        self._runs: list[tuple[str, Element]] = []
        self._read(_OVERLONG_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")))

    def _read(self, html: str) -> None:
        position = 0
        for match in _MARKUP.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            if match["end"]:
                self._end(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
            elif not self.title and (match["raw"] or "").lower() == "title":
                self.title = " ".join(unescape(match["raw_text"]).split())
        self._add_text(html[position:])
        self._end_block()
        self._close(self.elements[0])

    def _add_text(self, text: str) -> None:
        if text and not self._top.unseen:
            self._runs.append((unescape(text), self._top))

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS and (self._top.box.unseen or not self._top.unseen):
            self._end_block()
            while tag != "br" and self._top.box.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(self._top.box)
        is_self_closing = (
            attribute_text.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        )
        if tag in _VOID_TAGS or is_self_closing:
            return
        attrs = {
            k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(attribute_text)
        }
        parent = self._top
        element = Element(
            tag, parent, depth=parent.depth + 1, first_block=len(self.blocks)
        )
        element.box = element if tag in _BLOCK_TAGS else parent.box
        element.linked = parent.linked or tag == "a" and "href" in attrs
        element.unseen = parent.unseen or tag in _NON_TEXT_TAGS
        if attrs and tag not in ("html", "body"):
            element.names = " ".join(
                attrs[k] for k in ("class", "id", "role") if k in attrs
            )
            if "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", "")):
                element.unseen = True
        self.elements.append(element)
        self._open[tag] += 1
        self._top = element

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._top.unseen:
            self._end_block()
        if self._open[tag]:
            element = self._top
            while element.tag != tag:
                element = element.parent
            # A misnested inline end tag must not close block elements opened after its start tag.
            if (
                element.box in (element, self._top.box)
                or element.unseen
                or element.linked
            ):
                self._close(element)

    def _close(self, element: Element) -> None:
        while self._top is not element.parent:
            self._top.stop_block = len(self.blocks)
            self._open[self._top.tag] -= 1
            self._top = self._top.parent

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        non_blank_runs = [(text, element) for text, element in runs if text.strip()]
        if non_blank_runs:
            text = " ".join("".join(text for text, _ in runs).split())
            link_chars = sum(
                len(text.strip()) for text, element in non_blank_runs if element.linked
            )
            ancestor = common_ancestor(non_blank_runs[0][1], non_blank_runs[-1][1])
            self.blocks.append(Block(text, min(link_chars, len(text)), ancestor))


def common_ancestor(a: Element, b: Element) -> Element:
    """Return the lowest common ancestor of two elements, which may be one of them."""
    while a is not b:
        a, b = (a.parent, b) if a.depth > b.depth else (a, b.parent)
    return a
