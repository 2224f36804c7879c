"""Parse a web page into a simplified DOM tree for merging into a site style tree.

Containers and styled blocks are *presentation nodes*. Consecutive plain paragraphs, headings and
list items form one *content node*, so an article's structure does not depend on its paragraph count.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

CONTENT_TAG = "#text"

# Bit flags for ``Node.marks``, declared by an element's tag or role or inferred from its id or class.
ARTICLE = 1
MAIN = 2
FURNITURE = 4
NAMED_FURNITURE = 8

# HTML elements grouped by how their text content is handled.
_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header main "
    "menu nav ol search section table ul".split()
)
_PARAGRAPH_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 hgroup hr legend li p pre summary "
    "tbody td tfoot th thead tr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_UNTRACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_DISPLAY_ATTRIBUTES = ("id", "class", "role", "style", "align", "width", "bgcolor")

# Tags and ARIA roles that mark boilerplate, and keywords in ids and class names that suggest it.
_BOILERPLATE_TAGS_AND_ROLES = frozenset(
    "aside banner complementary contentinfo dialog footer header menu nav navigation search".split()
)
_BOILERPLATE_KEYWORDS = _BOILERPLATE_TAGS_AND_ROLES | frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments consent cookie "
    "cookies form masthead modal navbar newsletter notice popup promo related share sidebar "
    "sponsor sponsored".split()
)
_DIGITS_PATTERN = re.compile("[0-9]+")
_STATE_CLASS_PATTERN = re.compile(r"(?:^|\s)(?:has|is|no|with|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Node:
    """A node in the page outline. ``look`` holds the tag and its display attributes."""

    look: str
    marks: int = 0
    children: list[Node] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)


def parse_outline(html: str) -> Node:
    """Parse a page and return its root node. Malformed HTML is parsed on a best-effort basis."""
    parser = _OutlineParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    parser.end_block()
    return parser.open[0].node


class _OpenElement(NamedTuple):
    """An open element, the node that receives its text, and its nearest block tag (self or ancestor)."""

    tag: str
    node: Node
    block: str
    is_silent: bool


class _OutlineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.open = [_OpenElement("", Node("body"), "", False)]
        self.n_open: Counter[str] = Counter()
        self.pieces: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _CONTAINER_TAGS or tag in _PARAGRAPH_TAGS
        if is_block and not any(
            self.n_open[name] for name in ("button", "noscript", "template")
        ):
            while (
                block := self.open[-1].block
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block)
            self.end_block()
        elif tag == "br":
            self.handle_data(" ")
        if tag in _UNTRACKED_TAGS:
            return
        _, node, block, skip_text = self.open[-1]
        attributes = {name: value or "" for name, value in attrs}
        skip_text = skip_text or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        display_attrs = [
            f"{name}={_DIGITS_PATTERN.sub('', attributes[name])}"
            for name in _DISPLAY_ATTRIBUTES
            if name in attributes
        ]
        if tag in _CONTAINER_TAGS or (is_block and display_attrs):
            node.children.append(
                Node(" ".join([tag, *display_attrs]), self._marks(tag, attributes))
            )
            node = node.children[-1]
        self.open.append(_OpenElement(tag, node, tag if is_block else block, skip_text))
        self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self.n_open[tag] and closed_tag != tag:
            if self.open[-1].tag == self.open[-1].block and not self.open[-1].is_silent:
                self.end_block()
            closed_tag = self.open.pop().tag
            self.n_open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self.open[-1].is_silent:
            self.pieces.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush buffered text to the open node's trailing content node, creating one if needed."""
        text = " ".join("".join(self.pieces).split())
        self.pieces.clear()
        if text:
            parent = self.open[-1].node
            if not parent.children or parent.children[-1].look != CONTENT_TAG:
                parent.children.append(Node(CONTENT_TAG))
            parent.children[-1].blocks.append(text)

    def _marks(self, tag: str, attributes: dict[str, str]) -> int:
        """Compute an element's flags. A form is only a boilerplate hint, as some wrap the whole page."""
        if tag in ("h1", "h2", "h3", "h4", "h5", "h6"):
            return 0
        tag_and_role = {tag, attributes.get("role")}
        id_and_classes = _STATE_CLASS_PATTERN.sub(
            "", f"{attributes.get('id', '')} {attributes.get('class', '')}"
        )
        tokens = {
            *tag_and_role,
            *map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", id_and_classes)),
        }
        exempt_tokens = {"header"} if self.n_open["article"] else set()
        return (
            ARTICLE * ("article" in tag_and_role)
            | MAIN * bool(tag_and_role & {"article", "main"})
            | FURNITURE
            * bool((tag_and_role - exempt_tokens) & _BOILERPLATE_TAGS_AND_ROLES)
            | NAMED_FURNITURE * bool((tokens - exempt_tokens) & _BOILERPLATE_KEYWORDS)
        )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        "style" in attributes and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )
