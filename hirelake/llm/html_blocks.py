"""Parse an HTML page into text blocks and hashed subtrees in a single pass, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tag categories: block-level (split the text), void (no end tag) and boilerplate (never article content).
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
# Open elements that each start tag implicitly closes.
_CELLS, _TERMS = {"td", "th"}, {"dd", "dt"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {*_CELLS, "tr"},
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice popup promo "
    "related share sidebar social sponsor sponsored subscribe".split()
)

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        | [!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_CLASS_ID_ROLE_ATTRIBUTES = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
# Skip names such as "has-sidebar", which describe the layout rather than the element.
_ATTRIBUTE_WORDS = re.compile(r"\b(?:has|with|no|tag|category)[-_][\w-]+|([a-z]+)")
_MAIN_ROLE = re.compile(r"""\srole\s*=\s*["']?main\b""", re.IGNORECASE)
_HASH_MASK = (1 << 63) - 1


class Block(NamedTuple):
    """A block of text. ``container`` identifies its element's block-level parent; ``furniture`` flags boilerplate."""

    text: str
    container: int
    in_article: bool
    furniture: bool
    only_links: bool


class Subtree(NamedTuple):
    """A block-level element, stored as a hash of its tag path, structure and text, plus its range of blocks."""

    hash: int
    start: int
    stop: int


@dataclass(slots=True)
class _Element:
    tag: str
    in_article: bool = False
    furniture: bool = False
    block: "_Box | None" = None


@dataclass(slots=True)
class _Box:
    """An open block-level element."""

    tag: str
    number: int
    container: int
    path: int
    hash: int
    start: int
    furniture: bool


@dataclass
class Page:
    blocks: list[Block] = field(default_factory=list)
    subtrees: list[Subtree] = field(default_factory=list)


class _PageParser:
    def __init__(self):
        self.page = Page()
        self._open = [_Element("", block=_Box("", 0, 0, 0, 0, 0, False))]
        self._open_tags = Counter()
        self._pieces, self._boxes = [], 0
        # Tracks whether the current block's fragments with alphanumeric text are inside a link.
        self._linked = set()

    def text(self, fragment: str) -> None:
        element = self._open[-1]
        if element.furniture == element.block.furniture:
            self._pieces.append(unescape(fragment))
            if any(map(str.isalnum, self._pieces[-1])):
                self._linked.add(self._open_tags["a"] > 0)

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            box = element.block
            box.hash = xxh3_64_intdigest(text.encode(), box.hash) & _HASH_MASK
            only_links = self._linked == {True}
            self.page.blocks.append(
                Block(
                    text, box.container, element.in_article, box.furniture, only_links
                )
            )
        self._pieces, self._linked = [], set()

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(open_tag)
        elif tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        parent = self._open[-1]
        keywords = (
            _ATTRIBUTE_WORDS.findall(
                " ".join(_CLASS_ID_ROLE_ATTRIBUTES.findall(attributes.lower()))
            )
            if attributes
            else ()
        )
        is_main = tag == "main" or (
            "main" in keywords and _MAIN_ROLE.search(attributes) is not None
        )
        has_boilerplate_keyword = (
            not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
            or "header" in keywords
            and not parent.in_article
        )
        is_article_header = tag == "header" and self._open_tags["article"] > 0
        matches_boilerplate = (tag in _BOILERPLATE_TAGS and not is_article_header) or (
            has_boilerplate_keyword and tag not in ("html", "body")
        )
        is_boilerplate = not is_main and (matches_boilerplate or parent.furniture)
        box = parent.block
        if tag in _BLOCK_TAGS:
            self._boxes += 1
            path_hash = xxh3_64_intdigest(tag.encode(), box.path) & _HASH_MASK
            box = _Box(
                tag,
                self._boxes,
                box.number,
                path_hash,
                path_hash,
                len(self.page.blocks),
                is_boilerplate,
            )
        self._open.append(
            _Element(
                tag,
                parent.in_article or is_main or tag == "article",
                is_boilerplate,
                box,
            )
        )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        """Close the innermost matching element and its open descendants. An unmatched end tag only ends a block."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

    def _close(self) -> str:
        if (tag := self._open[-1].tag) in _BLOCK_TAGS:
            self._end_block()
            box = self._open[-1].block
            parent_box = self._open[-2].block
            if box.start < len(self.page.blocks):
                self.page.subtrees.append(
                    Subtree(box.hash, box.start, len(self.page.blocks))
                )
                parent_box.hash = (
                    parent_box.hash * 0x9E3779B97F4A7C15 + box.hash
                ) & _HASH_MASK
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def finish(self) -> Page:
        while len(self._open) > 1:
            self._close()
        self._end_block()
        return self.page


def parse_page(html: str | None) -> Page:
    """Parse HTML, dropping scripts, styles and comments, decoding entities and collapsing whitespace."""
    parser = _PageParser()
    parts = _MARKUP.split(html or "")
    parser.text(parts[0])
    for closing, tag, attributes, text in zip(
        *(parts[group::5] for group in range(2, 6))
    ):
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    return parser.finish()
