"""Parse an HTML page into text blocks and the hashed element subtrees that contain them."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from hashlib import blake2b
from typing import NamedTuple

# HTML tags grouped by layout and parsing behaviour.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": BLOCK_TAGS,
}

# Tags and class, id or role tokens that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies share sidebar social sponsor "
    "sponsored subscribe".split()
)

# Bit flags for the context in which text appears. FURNITURE indicates boilerplate.
FURNITURE, ARTICLE, MAIN, LINK = 1, 2, 4, 8

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|<[!?][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_DESCRIPTIVE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_HIDDEN = "[hidden]"


class Block(NamedTuple):
    """Text between block boundaries, with the context flags (``marks``) common to all of it."""

    text: str
    marks: int


class Subtree(NamedTuple):
    """An element spanning the blocks in ``[first, stop)``.

    ``digest`` hashes its tags and text; ``path`` hashes the tags and classes from the root to it.
    """

    digest: int
    path: int
    tag: str
    first: int
    stop: int


@dataclass(slots=True)
class _Element:
    tag: str
    marks: int
    block_depth: int
    first: int
    hasher: blake2b
    path: bytes


def _parse_attribute_tokens(attributes: str) -> list[str]:
    """Return the tokens in an element's class, id and role, or ``[_HIDDEN]`` if it is hidden."""
    tokens = []
    for name, value in _ATTRIBUTE.findall(attributes.lower()):
        if name in ("class", "id", "role"):
            tokens += value.strip("\"'").split()
        elif name == "hidden":
            return [_HIDDEN]
    relevant_tokens = (
        token for token in tokens if not token.startswith(_DESCRIPTIVE_PREFIXES)
    )
    return re.findall("[a-z]+", " ".join(relevant_tokens))


class Outline:
    """A parsed page: its ``blocks`` in document order, ``subtrees`` and ``landmarks`` flags.

    Malformed HTML is parsed leniently in linear time: unclosed elements end with their parent or
    the page, and unmatched end tags are ignored. Digests exclude attributes so that a menu has
    the same hash regardless of which entry is highlighted.
    """

    def __init__(self, markup: str):
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self.landmarks = 0
        self._open = [_Element("", 0, 0, 0, blake2b(digest_size=8), b"")]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._marks = ~0

        parts = _MARKUP.split(markup.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            *(parts[i::5] for i in range(2, 6))
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._close_from(1)
        self._end_block()

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.marks & ~self._open[element.block_depth].marks & FURNITURE:
            return
        self._pieces.append(html.unescape(text))
        if not text.isspace():
            self._marks &= element.marks

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(text, self._marks))
                self._open[-1].hasher.update(f"{text}\n".encode())
            self._pieces, self._marks = [], ~0

    def _marks_of(self, tag: str, tokens: list[str]) -> int:
        flags = self._open[-1].marks
        if tag in ("html", "body"):
            return flags
        if tag == "main":
            return flags & ~FURNITURE | MAIN
        is_page_header = tag == "header" and not flags & ARTICLE
        has_boilerplate_token = _HIDDEN in tokens or not BOILERPLATE_NAMES.isdisjoint(
            tokens
        )
        if is_page_header or has_boilerplate_token or tag in BOILERPLATE_TAGS:
            return flags | FURNITURE
        return flags | (ARTICLE if tag == "article" else LINK if tag == "a" else 0)

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block or tag in ("br", "hr"):
            self._end_block()
        if tag in VOID_TAGS or not is_block and tag != "a" and attributes.endswith("/"):
            return
        while is_block and tag in IMPLICITLY_CLOSED_BY.get(
            self._open[self._open[-1].block_depth].tag, ()
        ):
            self._close_from(self._open[-1].block_depth)

        tokens = _parse_attribute_tokens(attributes) if attributes else []
        parent = self._open[-1]
        depth = len(self._open)
        flags = self._marks_of(tag, tokens)
        if not flags & FURNITURE:
            self.landmarks |= flags & (ARTICLE | MAIN)
        if is_block:
            hasher = blake2b(f"<{tag}>".encode(), digest_size=8)
            path = blake2b(
                parent.path + f"{tag}{tokens}".encode(), digest_size=8
            ).digest()
            element = _Element(tag, flags, depth, len(self.blocks), hasher, path)
        else:
            element = _Element(
                tag, flags, parent.block_depth, 0, parent.hasher, parent.path
            )
        self._open.append(element)
        self._depths[tag].append(depth)

    def _end(self, tag: str) -> None:
        depths = self._depths.get(tag)
        if tag in BLOCK_TAGS:
            self._end_block()
        if depths and (tag in BLOCK_TAGS or depths[-1] > self._open[-1].block_depth):
            self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open[-1]
            if element.tag in BLOCK_TAGS:
                self._end_block()
                if element.first < len(self.blocks):
                    digest = element.hasher.digest()
                    self._open[-2].hasher.update(digest)
                    hashes = (
                        int.from_bytes(raw, signed=True)
                        for raw in (digest, element.path)
                    )
                    block_range = element.first, len(self.blocks)
                    self.subtrees.append(Subtree(*hashes, element.tag, *block_range))
            self._depths[self._open.pop().tag].pop()
