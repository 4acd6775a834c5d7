"""Parse an HTML page into a tree of blocks and text runs in linear time, handling malformed markup like a browser."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from itertools import groupby
from typing import NamedTuple

# Matches a comment, a declaration, or a tag (capturing slash, name and attributes). Each may be truncated at EOF.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML element categories: raw text (not parsed as markup), skipped (no body text), void (no end tag) and block-level.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in "script style title textarea iframe".split()
}
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
# Start tag -> (tags it implicitly closes, scope tags). A more recently opened scope tag prevents the implicit close.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
}


class Node(NamedTuple):
    """An element, or a text run if `tag` is empty. Nodes are stored in document order, starting with the root.

    Attributes:
        names: Lowercase words from the class, id, role and itemprop attributes, plus "hidden" for hidden elements.
        linked: Number of text characters inside links.
        block: Block id. Text runs with the same id are rendered as one block.
    """

    parent: int
    depth: int
    tag: str = ""
    names: tuple[str, ...] = ()
    text: str = ""
    linked: int = 0
    block: int = 0


def parse_page(
    html: str, significant_names: frozenset[str] = frozenset()
) -> list[Node]:
    """Parse a page into nodes. An inline element gets a node only if it has one of the `significant_names`."""
    builder = _TreeBuilder(significant_names)
    position = 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        (slash, tag, attributes), position = markup.groups(""), markup.end()
        if (tag := tag.lower()) in _RAW_TEXT_END_PATTERNS:
            is_closed = slash or (attributes.endswith("/") and builder.last_open("svg"))
            position = (
                position
                if is_closed
                else _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            )
        elif slash:
            builder.end(tag)
        elif tag not in ("", "html", "head", "body"):
            builder.start(tag, attributes)
    builder.add_text(html[position:])
    builder.flush()
    return builder.nodes


def join_text_runs(runs: Iterable[Node]) -> str:
    """Join text runs, given in document order, into one line per block with whitespace collapsed."""
    blocks = (
        " ".join("".join(run.text for run in group).split())
        for _, group in groupby(runs, lambda run: run.block)
    )
    return "\n".join(filter(None, blocks))


class _OpenElement(NamedTuple):
    """An open element, with the node that receives its text and the stack index of the innermost open block."""

    tag: str
    node: int
    block_at: int
    is_link: bool
    is_unread: bool


class _TreeBuilder:
    def __init__(self, significant_names: frozenset[str]) -> None:
        self.nodes = [Node(-1, 0, "body")]
        self._telling_names = significant_names
        self._open = [_OpenElement("body", 0, 0, False, False)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._texts: list[str] = []
        self._linked = self._block = 0
        self._after_break = False

    def last_open(self, tag: str) -> int:
        return indices[-1] if (indices := self._places.get(tag)) else 0

    def add_text(self, text: str) -> None:
        if not self._open[-1].is_unread:
            self._texts.append(_unescape_html(text))
            self._linked += (
                len(self._texts[-1].strip()) if self._open[-1].is_link else 0
            )
            self._after_break = self._after_break and text.isspace()

    def flush(self, ends_block: bool = True) -> None:
        if self._texts:
            text = "".join(self._texts)
            parent = self._open[-1].node
            if text.strip() or (text and not ends_block):
                self.nodes.append(
                    Node(
                        parent,
                        self.nodes[parent].depth + 1,
                        "",
                        (),
                        text,
                        self._linked,
                        self._block,
                    )
                )
            self._texts, self._linked = [], 0
        self._block += ends_block

    def start(self, tag: str, attributes: str) -> None:
        if is_block := tag in _BLOCK_TAGS:
            self._end_implied_by(tag)
            self.flush()
        elif tag == "br":
            # A single <br> counts as whitespace; two in a row start a new paragraph.
            self._texts.append(" ")
            if self._after_break:
                self.flush()
            self._after_break = True
        if tag in _VOID_TAGS or (
            attributes.endswith("/")
            and (tag in _SKIPPED_TAGS or self._open[-1].is_unread)
        ):
            return
        (_, node, block_index, is_link, is_skipped), names = self._open[-1], (
            _names(attributes) if attributes else ()
        )
        if is_block or not (
            self._telling_names.isdisjoint(names)
            or self.last_open("pre")
            or self.last_open("code")
        ):
            self.flush(ends_block=False)
            self.nodes.append(Node(node, self.nodes[node].depth + 1, tag, names))
            node = len(self.nodes) - 1
        self._places[tag].append(stack_index := len(self._open))
        is_link = is_link or (tag == "a" and "href" in attributes.lower())
        self._open.append(
            _OpenElement(
                tag,
                node,
                stack_index if is_block else block_index,
                is_link,
                is_skipped or tag in _SKIPPED_TAGS,
            )
        )

    def end(self, tag: str) -> None:
        stack_index = self.last_open(tag)
        if stack_index and (
            tag in _BLOCK_TAGS
            or tag in _SKIPPED_TAGS
            or stack_index > self._open[-1].block_at
        ):
            self._close_from(stack_index)
        elif tag == "p":
            self.flush()

    def _end_implied_by(self, tag: str) -> None:
        if (
            self._open[block_index := self._open[-1].block_at].tag == "p"
            and not self._open[-1].is_unread
        ):
            self._close_from(block_index)
        if tag in _IMPLIED_END_TAGS:
            close_index, scope_index = (
                max(map(self.last_open, tags)) for tags in _IMPLIED_END_TAGS[tag]
            )
            if close_index > scope_index:
                self._close_from(close_index)

    def _close_from(self, stack_index: int) -> None:
        if self._open[-1].node != self._open[stack_index - 1].node:
            self.flush(ends_block=self._open[-1].block_at >= stack_index)
        while len(self._open) > stack_index:
            self._places[self._open.pop().tag].pop()


def _names(attributes: str) -> tuple[str, ...]:
    words = []
    for name, value in _ATTRIBUTE.findall(attributes):
        if (name := name.lower()) in ("class", "id", "role", "itemprop"):
            words += map(str.lower, _NAME_WORD.findall(value))
        elif name == "hidden" or (name == "style" and _HIDING_STYLE.search(value)):
            words.append("hidden")
    return tuple(words)


def _unescape_html(text: str) -> str:
    """Decode HTML character references and strip any leading byte order mark.

    Overlong numeric references are truncated first: Python refuses to parse integers with thousands of digits, and
    they are not valid code points anyway.
    """
    return unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    ).lstrip("\ufeff")
