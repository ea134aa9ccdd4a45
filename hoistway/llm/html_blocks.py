"""Split HTML pages into leaf text blocks and build a feature vector from each block's tag path and words."""

import re
import zlib
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hoistway.llm import words
from hoistway.llm.arrays import Ragged, lengths_to_offsets

# Block elements end a text block, void elements have no end tag, and invisible elements are not rendered as text.
BLOCK_TAGS = (
    *(
        "address",
        "article",
        "aside",
        "blockquote",
        "body",
        "button",
        "caption",
        "center",
        "dd",
        "details",
        "dialog",
    ),
    *(
        "div",
        "dl",
        "dt",
        "fieldset",
        "figcaption",
        "figure",
        "footer",
        "form",
        "h1",
        "h2",
        "h3",
        "h4",
        "h5",
        "h6",
    ),
    *(
        "header",
        "hgroup",
        "hr",
        "label",
        "legend",
        "li",
        "main",
        "menu",
        "nav",
        "ol",
        "p",
        "pre",
        "section",
    ),
    *("summary", "table", "td", "th", "tr", "ul"),
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = {
    *(
        "audio",
        "canvas",
        "iframe",
        "noembed",
        "noframes",
        "noscript",
        "object",
        "script",
        "select",
        "style",
        "svg",
    ),
    *("template", "textarea", "title", "video"),
}
# Maps a start tag to the open elements it implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in tag names, classes, ids and roles that hint at the purpose of a page section.
HINTS = {
    "menu": (
        "nav",
        "navbar",
        "navigation",
        "menu",
        "breadcrumb",
        "breadcrumbs",
        "pagination",
        "pager",
        "toolbar",
    ),
    "header": ("header", "masthead", "topbar", "logo"),
    "footer": ("footer", "foot", "contentinfo", "colophon", "copyright", "legal"),
    "sidebar": ("aside", "sidebar", "side", "complementary", "widget", "rail"),
    "notice": (
        "cookie",
        "cookies",
        "consent",
        "gdpr",
        "notice",
        "alert",
        "dialog",
        "modal",
        "popup",
        "disclaimer",
    ),
    "advert": (
        "ad",
        "ads",
        "advert",
        "advertisement",
        "banner",
        "promo",
        "sponsor",
        "sponsored",
    ),
    "form": ("form", "login", "newsletter", "search", "signup", "subscribe"),
    "comments": (
        "comment",
        "comments",
        "discussion",
        "replies",
        "reply",
        "respond",
        "responses",
    ),
    "links": (
        "related",
        "recommended",
        "popular",
        "trending",
        "teaser",
        "share",
        "social",
        "tags",
        "byline",
    ),
    "content": ("article", "main", "content", "entry", "post", "story"),
}
# Name prefixes that describe what an element contains or how it is categorized, rather than what it is.
QUALIFIERS = (
    "has",
    "with",
    "without",
    "no",
    "show",
    "hide",
    "tag",
    "category",
    "topic",
)
_HASHED_NAMES, _HASHED_WORDS = 16, 32
_HINT_FEATURES = (
    *(f"hint:{kind}" for kind in HINTS),
    "mentions:other",
    "innermost:content",
    "innermost:other",
)
_FEATURES = (*BLOCK_TAGS, *_HINT_FEATURES, *range(_HASHED_NAMES))
FEATURE_BITS = {feature: 1 << index for index, feature in enumerate(_FEATURES)}
BOILERPLATE_HINTS = sum(
    FEATURE_BITS[f"hint:{kind}"] for kind in HINTS if kind != "content"
)
_INNERMOST_MASK = FEATURE_BITS["innermost:content"] | FEATURE_BITS["innermost:other"]
_HINT_BITS = {
    word: FEATURE_BITS[f"hint:{kind}"]
    for kind, hint_words in HINTS.items()
    for word in hint_words
}
_NAME_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_NOT_DISPLAYED = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    text: str
    path: int
    """Bitmask of ``FEATURE_BITS`` for the tags, hints and hashed names on the path from the root to the block."""
    link_share: float
    parent: int
    """Sequence number of the element that encloses this block's element."""


class _Element(NamedTuple):
    tag: str
    path: int
    number: int
    parent: int
    unseen: bool
    in_link: bool
    block_depth: int


def extract_leaf_blocks(html: str) -> list[Block]:
    """Extract the visible text between block boundaries, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def vectorize_blocks(pages: list[list[Block]]) -> Ragged:
    """Build one feature vector per block, grouped by page: path bits, hashed words, and size and position features."""
    blocks = [block for page in pages for block in page]
    offsets = lengths_to_offsets([len(page) for page in pages])
    path_bytes = len(_FEATURES) // 8 + 1
    packed = np.frombuffer(
        b"".join(block.path.to_bytes(path_bytes, "little") for block in blocks),
        np.uint8,
    )
    paths = np.unpackbits(
        packed.reshape(-1, path_bytes), axis=1, count=len(_FEATURES), bitorder="little"
    )

    texts = Ragged.of_bytes(
        pa.array([block.text for block in blocks], pa.large_string())
    )
    hashes = words.hash_words(words.lower_ascii(texts))
    bucket_ids = hashes.owners() * _HASHED_WORDS + (
        hashes.values % _HASHED_WORDS
    ).astype(np.int64)
    counts = np.bincount(bucket_ids, minlength=len(blocks) * _HASHED_WORDS).reshape(
        -1, _HASHED_WORDS
    )

    link_densities = np.array([block.link_share for block in blocks])
    page_ids = np.repeat(np.arange(len(pages)), np.diff(offsets))
    non_link_bytes = texts.lengths * (1 - link_densities)
    parent_keys = page_ids << 32 | np.array(
        [block.parent for block in blocks], np.int64
    )
    _, parent_ids = np.unique(parent_keys, return_inverse=True)
    in_content = paths[:, _FEATURES.index("innermost:content")]
    scalar_features = [
        (np.bincount(page_ids, in_content)[page_ids] > 0) & (in_content == 0),
        np.log1p(hashes.lengths) / 3,
        link_densities,
        np.isin(texts.values[texts.offsets[1:] - 1], list(b".!?")),
        np.bincount(parent_ids, non_link_bytes)[parent_ids]
        / (np.bincount(page_ids, non_link_bytes)[page_ids] + 1),
        np.diff(parent_keys, prepend=-1) == 0,
        np.diff(parent_keys, append=-1) == 0,
    ]
    columns = [
        paths,
        counts / (hashes.lengths[:, None] + 1),
        np.column_stack(scalar_features),
    ]
    return Ragged(np.concatenate(columns, axis=1, dtype=np.float32), offsets)


def _name_bits(names: str) -> int:
    """Return the bitmask of hints and hashed tokens for an element's class, id and role names.

    A compound name that starts with a qualifier, or appears alongside a content name, only *mentions* another section:
    ``content sidebar-left`` is not a sidebar. Mentions get a separate feature so the classifier can weight them.
    """
    tokenized_names = [
        [token.lower() for token in _NAME_TOKEN.findall(name)] for name in names.split()
    ]
    is_content = any(
        tokens and all(token in HINTS["content"] for token in tokens)
        for tokens in tokenized_names
    )
    bits = 0
    for tokens in tokenized_names:
        is_mention = len(tokens) > 1 and (is_content or tokens[0] in QUALIFIERS)
        for token in tokens:
            bit = (
                _HINT_BITS.get(token)
                or FEATURE_BITS[zlib.crc32(token.encode()) % _HASHED_NAMES]
            )
            bits |= (
                FEATURE_BITS["mentions:other"]
                if is_mention and bit & BOILERPLATE_HINTS
                else bit
            )
    return bits


class _BlockParser(HTMLParser):
    """HTML parser that tracks open elements on a stack, ignoring unmatched end tags and inferring missing ones."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [_Element("", 0, 0, 0, False, False, 0)]
        self._open_tags = Counter()
        self._elements = 0
        self._parts: list[str] = []
        self._linked = 0
        self._first: _Element | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in FEATURE_BITS
        if is_block:
            while self._stack[depth := self._stack[-1].block_depth].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_down_to(depth)
            if not self._stack[-1].unseen:
                self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._stack[-1], dict(attrs)
        element_bits = FEATURE_BITS.get(tag, 0) | _HINT_BITS.get(tag, 0)
        is_hidden = parent.unseen or tag in _INVISIBLE_TAGS
        if attributes and tag not in ("html", "body"):
            is_hidden = (
                is_hidden
                or "hidden" in attributes
                or bool(_NOT_DISPLAYED.search(attributes.get("style") or ""))
            )
            element_bits |= _name_bits(
                " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
            )
        path = parent.path | element_bits
        if element_bits & (BOILERPLATE_HINTS | FEATURE_BITS["hint:content"]):
            path = (
                path & ~_INNERMOST_MASK
                | FEATURE_BITS[
                    (
                        "innermost:other"
                        if element_bits & BOILERPLATE_HINTS
                        else "innermost:content"
                    )
                ]
            )
        self._elements += 1
        element_ids = (
            (self._elements, parent.number)
            if is_block
            else (parent.number, parent.parent)
        )
        depth = (
            len(self._stack)
            if is_block or tag in _INVISIBLE_TAGS
            else parent.block_depth
        )
        self._stack.append(
            _Element(
                tag, path, *element_ids, is_hidden, parent.in_link or tag == "a", depth
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close_down_to(
                next(
                    i
                    for i in reversed(range(len(self._stack)))
                    if self._stack[i].tag == tag
                )
            )

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if element.unseen:
            return
        self._parts.append(data)
        if data.strip():
            # An inline element's features apply to a block only if it contains all of the block's text.
            self._first = (
                self._first._replace(path=self._first.path & element.path)
                if self._first
                else element
            )
            self._linked += len(data.strip()) * element.in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; some versions of the base class raise on an unknown keyword."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._first:
            text = " ".join("".join(self._parts).split())
            self.blocks.append(
                Block(
                    text,
                    self._first.path,
                    min(self._linked / len(text), 1.0),
                    self._first.parent,
                )
            )
        self._parts, self._linked, self._first = [], 0, None

    def _close_down_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack.pop()
            self._open_tags[element.tag] -= 1
            if element.tag in FEATURE_BITS and not element.unseen:
                self.end_block()
