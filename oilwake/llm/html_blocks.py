"""HTML parsing into leaf text blocks, each with its path of ancestor tags."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories: inline, void (no content), and never rendered as text.
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Inline elements with these classes are not part of the surrounding text and are labelled separately.
AD_OR_HIDDEN_CLASSES = frozenset(
    ".ad .ads .advert .advertisement .sponsor .sponsored .promo .hidden".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" and "tag-social" describe an element's contents, not its role.
_DESCRIPTIVE_CLASS = re.compile(
    r"\b(?:has|no|with|without|tag|category)[-_](?!list|cloud)\S+"
)
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{9,})")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """A leaf text block.

    ``path`` holds the tags enclosing the whole block, plus dot-prefixed tokens from their classes,
    ids, roles and labels. ``parent`` is the index of the parent of the block's element.
    """

    text: str
    path: frozenset[str]
    link_share: float
    parent: int


class _Element(NamedTuple):
    tag: str
    path: frozenset[str]
    block: int
    parent: int
    apart: bool = False


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return non-blank blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(
        _LONG_CHAR_REFERENCE.sub(_shorten_char_reference, html.removeprefix("\ufeff"))
    )
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", frozenset(), 0, 0)]
        self._depths = Counter()
        self._elements = 0
        self._pieces: list[tuple[str, frozenset[str]]] = []

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        attr_tokens = _names(attrs)
        is_rendered = tag not in _NON_RENDERED_TAGS and self._shown()
        is_block = is_rendered and tag not in _INLINE_TAGS
        is_ad_or_hidden = (
            is_rendered
            and tag not in _VOID_TAGS
            and not AD_OR_HIDDEN_CLASSES.isdisjoint(attr_tokens)
        )
        if is_block or is_ad_or_hidden:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        if is_block:
            self.handle_endtag("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._open[-1].tag)
        elif tag == "a" == self._open[-1].tag:
            self.handle_endtag("a")
        self._elements += 1
        enclosing = self._open[-1]
        block_and_parent = (
            (self._elements, enclosing.block)
            if is_block
            else (enclosing.block, enclosing.parent)
        )
        # Ancestors of <main> are layout containers regardless of their names, so reset the path.
        ancestor_path = frozenset() if is_block and tag == "main" else enclosing.path
        self._open.append(
            _Element(
                tag,
                ancestor_path | {tag, *attr_tokens},
                *block_and_parent,
                is_ad_or_hidden,
            )
        )
        self._depths[tag] += 1

    def handle_endtag(self, tag):
        depth = self._depths[tag]
        # </p> and </br> break the line even without a matching start tag.
        if (tag in ("p", "br") or depth and tag not in _INLINE_TAGS) and self._shown():
            self._end_block()
        if not depth:
            return
        # A misnested inline end tag does not close its enclosing block element.
        while self._depths[tag] == depth and (
            tag not in _INLINE_TAGS or self._open[-1].tag in _INLINE_TAGS
        ):
            if self._open[-1].apart:
                self._end_block()
            self._depths[self._open.pop().tag] -= 1

    def handle_data(self, data):
        if self._shown():
            self._pieces.append((data, self._open[-1].path))

    def parse_marked_section(self, start, report=True):
        # Browsers treat any "<![...>" as a comment; HTMLParser would fail on an unknown keyword.
        return self.parse_bogus_comment(start, report)

    def close(self):
        # Discard a truncated tag or comment, which HTMLParser would otherwise emit as text.
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _shown(self) -> bool:
        return self._open[-1].path.isdisjoint(_NON_RENDERED_TAGS)

    def _end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        raw_text = "".join(data for data, _ in fragments)
        if text := " ".join(raw_text.split()):
            path = frozenset.intersection(
                *(path for data, path in fragments if data.strip())
            )
            link_chars = sum(len(data) for data, path in fragments if "a" in path)
            self.blocks.append(
                Block(text, path, link_chars / len(raw_text), self._open[-1].parent)
            )


def _shorten_char_reference(reference: re.Match) -> str:
    """Shorten a numeric character reference to stay within the digit limit of ``int``.

    It decodes to the same character, since eight significant digits already exceed the Unicode range.
    """
    return f"&#0{reference[1].lstrip('0')[:8]}"


def _names(attrs: list[tuple[str, str | None]]) -> list[str]:
    attr_tokens = []
    for name, value in attrs:
        # Multi-word labels are titles or sentences rather than names.
        is_label = name == "aria-label" and len((value or "").split()) == 1
        if value and (is_label or name in ("class", "id", "role", "itemprop")):
            parts = _NAME_PART.findall(_DESCRIPTIVE_CLASS.sub("", value))
            attr_tokens += (f".{part.lower()}" for part in parts)
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value or ""):
            attr_tokens.append(".hidden")
    return attr_tokens
