"""Parse a web page into leaf blocks of visible text, each with its tag path."""

import re
from collections import Counter
from functools import partial
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements that start a new block, and those whose content is never rendered as body text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
NON_VISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_UNTRACKED_TAGS = frozenset(("html", "body", "hr"))
_TAG_START = re.compile("<[a-zA-Z/!?]")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A character reference with thousands of digits is invalid and exceeds Python's int parsing limit.
_shorten_references = partial(re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*").sub, r"&#\1")


class Block(NamedTuple):
    """A text block. ``path`` holds its enclosing tags and their dot-prefixed name tokens."""

    text: str
    tag: str
    path: frozenset[str]
    link_share: float


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return blocks in page order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    html = _shorten_references(html or "")
    truncated_tag = _TAG_START.search(html, html.rfind(">") + 1)
    parser.feed(html[: truncated_tag.start()] if truncated_tag else html)
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._stack: list[tuple[str, str, frozenset[str]]] = [("", "body", frozenset())]
        self._open: Counter[str] = Counter()
        self._unseen = self._linked = 0
        self._pieces: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or "-" in tag:
            if not self._unseen:
                self.end_block()
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while self._stack[-1][1] in tags_to_close and not self._unseen:
                self._pop()
            if tag not in _UNTRACKED_TAGS:
                path = self._stack[-1][2]
                tokens = _path_items(tag, attrs)
                self._push(
                    tag, tag, path if path.issuperset(tokens) else path.union(tokens)
                )
        elif tag in NON_VISIBLE_TAGS or (
            tag == "a" and any(name == "href" for name, _ in attrs)
        ):
            self._push(tag, *self._stack[-1][1:])
        elif tag == "br":
            self.handle_data(" ")

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                continue

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            if self._open["a"]:
                self._linked += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. The base class may reject it."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(text, *self._stack[-1][1:], min(self._linked / len(text), 1))
            )
        self._pieces, self._linked = [], 0

    def _push(self, tag: str, block_tag: str, path: frozenset[str]) -> None:
        self._stack.append((tag, block_tag, path))
        self._open[tag] += 1
        self._unseen += tag in NON_VISIBLE_TAGS

    def _pop(self) -> str:
        tag, block_tag, _ = self._stack[-1]
        if tag == block_tag and not self._unseen:
            self.end_block()
        self._stack.pop()
        self._open[tag] -= 1
        self._unseen -= tag in NON_VISIBLE_TAGS
        return tag


def _path_items(tag: str, attributes: list[tuple[str, str | None]]) -> list[str]:
    names = [
        value for name, value in attributes if value and name in ("class", "id", "role")
    ]
    if "-" in tag:
        names.append(tag)
    for name, value in attributes:
        if name == "hidden" or (
            name == "style" and re.search(r"display:\s*none", value or "")
        ):
            names.append("hidden")
    return [
        tag,
        *(f".{part.lower()}" for name in names for part in _NAME_PARTS.findall(name)),
    ]
