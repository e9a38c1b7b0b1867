"""Parse possibly malformed HTML into text blocks, each with a reference to its enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Block-level text elements and their containers. Both end a block; all other elements are inline.
TEXT_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li ol p pre summary "
    "table tbody td tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav search section".split()
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PAGE_TAGS = frozenset("body head html".split())
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody"}),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF = re.compile(r"&#0*+(\d{0,8})\d*+(?<=\d{9})")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``block`` is the element itself if it is block-level, otherwise its nearest block-level ancestor."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    parent: "Element | None" = None
    block: "Element | None" = None
    is_link: bool = False
    is_unread: bool = False


@dataclass(frozen=True, slots=True)
class Block:
    """The text between two block boundaries, with entities decoded and whitespace collapsed, and its link density."""

    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the visible text blocks and the block-level elements, both in document order. Runs in linear time."""
    parser, position = _BlockParser(), 0
    while markup := _MARKUP.search(html, position):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if not tag or tag in _PAGE_TAGS:
            continue
        if tag == "br":
            parser.add_text(" ")
        elif closing_slash:
            parser.close(tag)
        elif tag in _RAW_TEXT_ENDS and not attributes.endswith("/"):
            end_tag = _RAW_TEXT_ENDS[tag].search(html, position)
            position = end_tag.end() if end_tag else len(html)
        else:
            parser.open(tag, attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks, parser.elements


class _BlockParser:
    def __init__(self) -> None:
        body = Element("body")
        body.block = body
        self.blocks: list[Block] = []
        self.elements = [body]
        self._open, self._open_tags = [body], Counter()
        self._parts: list[str] = []
        self._linked = 0

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].is_unread:
            text = (
                unescape(_OVERLONG_CHAR_REF.sub(r"&#0\1", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            self._linked += len(text.strip()) * self._open[-1].is_link

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(text, min(self._linked / len(text), 1.0), self._open[-1].block)
            )
        self._parts, self._linked = [], 0

    def open(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in TEXT_TAGS or tag in CONTAINER_TAGS
        if is_block:
            self.end_block()
            while (
                enclosing_tag := self._open[-1].block.tag
            ) == "p" or enclosing_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(enclosing_tag)
        elif tag == "a":
            self.close(tag)
        if tag in _VOID_TAGS or raw_attributes.endswith("/") and tag != "a":
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        parent = self._open[-1]
        element = Element(tag, attributes, parent.block, parent.block)
        element.is_link = parent.is_link or tag == "a" and "href" in attributes
        element.is_unread = (
            parent.is_unread or tag in _SKIPPED_TAGS or _is_invisible(attributes)
        )
        if is_block:
            element.block = element
            self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag, None if is_block else element.block] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag. An inline end tag cannot close a block-level element."""
        is_block = tag in TEXT_TAGS or tag in CONTAINER_TAGS
        if is_block:
            self.end_block()
        is_closed = not self._open_tags[tag, None if is_block else self._open[-1].block]
        while not is_closed:
            element = self._open.pop()
            self._open_tags[
                element.tag, None if element.block is element else element.block
            ] -= 1
            is_closed = element.tag == tag


def _is_invisible(attributes: dict[str, str]) -> bool:
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return hidden or bool(_INVISIBLE_STYLE.search(attributes.get("style", "")))
