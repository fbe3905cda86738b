"""Parse the block structure of HTML pages into flat arrays using Python's built-in HTML parser."""

import re
import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import lru_cache
from html.parser import HTMLParser
from typing import Self

import numpy as np

# Width of the bitmask that the words in an element's naming attributes are hashed into.
NAME_BITS = 16


class NodeKind(IntEnum):
    """The type of a DOM node.

    ``TEXT`` is a leaf holding all text between two block boundaries. ``FURNITURE`` is boilerplate
    such as navigation and footers.
    """

    TEXT = auto()
    PAGE = auto()
    ARTICLE = auto()
    MAIN = auto()
    FURNITURE = auto()
    TITLE = auto()
    HEADING = auto()
    PARAGRAPH = auto()
    LIST = auto()
    TABLE = auto()
    BOX = auto()


_BLOCK_TAGS = {
    NodeKind.ARTICLE: "article",
    NodeKind.MAIN: "main",
    NodeKind.FURNITURE: "aside dialog footer form header menu nav search",
    NodeKind.TITLE: "h1",
    NodeKind.HEADING: "h2 h3 h4 h5 h6",
    NodeKind.PARAGRAPH: "blockquote figcaption p pre",
    NodeKind.LIST: "dd dl dt li ol ul",
    NodeKind.TABLE: "caption table tbody td tfoot th thead tr",
    NodeKind.BOX: "address center details div fieldset figure hgroup section summary",
}
_KIND_OF_TAG = {tag: kind for kind, tags in _BLOCK_TAGS.items() for tag in tags.split()}
_TEXT_BLOCK_KINDS = {
    NodeKind.TITLE,
    NodeKind.HEADING,
    NodeKind.PARAGRAPH,
    NodeKind.LIST,
    NodeKind.TABLE,
}

# Elements excluded from text extraction, and void elements, which have no content.
_SKIPPED_TAGS = set(
    """audio button canvas datalist iframe label noembed noframes noscript object script select
    style svg template textarea title video""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Open elements that each start tag implicitly closes. Any block also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or role that indicate main content or boilerplate, respectively.
_CONTENT_WORDS = set("article content entry main post story".split())
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright discussion footer
    gdpr header login masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo recommended related replies reply share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
# Words that describe an element's position or container type rather than its topic.
_LAYOUT_WORDS = set(
    """area bar block body bottom box button buttons col column container form global icons inner
    item items left link links list main page panel posts primary right secondary section side site
    slot thread top unit user wrap wrapper""".split()
)
_COMPOUND_BOILERPLATE_PATTERN = re.compile(
    "(?:{0})?(?:{1})(?:{0})?".format(
        "|".join(_LAYOUT_WORDS), "|".join(_BOILERPLATE_WORDS)
    )
)
# On a heading or table element, these refer to part of the article rather than site boilerplate.
_ARTICLE_PART_WORDS = {"footer", "header"}
_NAMING_ATTRIBUTES = {"class", "id", "itemprop", "role"}
_NO_HINTS = False, False, 0
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none")
# Eight digits already exceed the Unicode range, and Python rejects ints with thousands of digits.
_LONG_CHARREF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True)
class Nodes:
    """The nodes of several pages in document order; node ``n``'s subtree ends before ``end[n]``.

    Each page begins with a root node of kind ``PAGE``, which is its own parent.
    """

    kind: np.ndarray
    parent: np.ndarray
    end: np.ndarray
    named_content: np.ndarray
    named_furniture: np.ndarray
    name_bits: np.ndarray
    link_chars: np.ndarray
    texts: list[str]

    @classmethod
    def parse(cls, pages: Iterable[str]) -> Self:
        """Parse HTML leniently: ignore unmatched end tags and close open elements at page end."""
        rows: list[list] = []
        for html in pages:
            builder = _TreeBuilder(rows)
            # Marked sections have no meaning in HTML, and the parser fails on unknown ones.
            builder.feed(
                _LONG_CHARREF_PATTERN.sub(r"&#\1", html).replace("<![", "<! [")
            )
            builder.close()
        *numeric_columns, texts = zip(*rows, strict=True)
        return cls(*map(np.array, numeric_columns), list(texts))


class _TreeBuilder(HTMLParser):
    """Appends a page's nodes to ``rows``, each as a list of the fields of ``Nodes``."""

    def __init__(self, rows: list[list]) -> None:
        super().__init__()
        self._rows = rows
        self._open: list[tuple[str, int | None]] = [("", len(rows))]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False
        rows.append([NodeKind.PAGE, len(rows), None, *_NO_HINTS, 0, ""])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        if tag in ("html", "body"):
            return
        kind = _KIND_OF_TAG.get(tag) or (
            NodeKind.BOX if self._stands_apart(tag, attrs) else None
        )
        if kind:
            self._end_text()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        parent = self._open[-1][1]
        if parent is None or tag in _SKIPPED_TAGS or _is_hidden(attrs):
            self._push(tag, None)
            return
        if kind:
            self._push(tag, len(self._rows))
            self._rows.append(
                [
                    kind,
                    parent,
                    None,
                    *_extract_hints(tag, _get_naming_attributes(attrs)),
                    0,
                    "",
                ]
            )
        self._in_link |= tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag == "a" or tag in _KIND_OF_TAG:
            self._in_link = False
        if tag in _KIND_OF_TAG:
            self._end_text()
        while self._n_open[tag] and self._pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] is not None:
            self._pieces.append(data)
            self._link_chars += len(data) * self._in_link

    def close(self) -> None:
        # Discard a truncated tag at the end of the page instead of flushing it as text.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            super().close()
        while self._open:
            self._pop()

    def _stands_apart(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Return whether to treat an inline or custom element as a block.

        This applies if it has a boilerplate hint and its parent is not a text block, or if it is
        nested in a block with the same tag.
        """
        parent = self._open[-1][1]
        if parent is None or tag in _SKIPPED_TAGS:
            return False
        if self._n_open[tag]:
            return True
        return (
            self._rows[parent][0] not in _TEXT_BLOCK_KINDS
            and _extract_hints(tag, _get_naming_attributes(attrs))[1]
        )

    def _push(self, tag: str, node_id: int | None) -> None:
        """Push an open element onto the stack. If ``node_id`` is None, its subtree is skipped."""
        self._open.append((tag, node_id))
        self._n_open[tag] += 1

    def _pop(self) -> str:
        tag, node_id = self._open[-1]
        if node_id is not None:
            self._end_text()
            self._rows[node_id][2] = len(self._rows)
        self._open.pop()
        self._n_open[tag] -= 1
        return tag

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            parent = next(
                node_id for _, node_id in reversed(self._open) if node_id is not None
            )
            link_chars = min(self._link_chars, len(text))
            self._rows.append(
                [
                    NodeKind.TEXT,
                    parent,
                    len(self._rows) + 1,
                    *_NO_HINTS,
                    link_chars,
                    text,
                ]
            )
        self._pieces, self._link_chars = [], 0


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(
        name == "hidden"
        or (name == "style" and _DISPLAY_NONE_PATTERN.search(value or ""))
        for name, value in attrs
    )


def _get_naming_attributes(
    attrs: list[tuple[str, str | None]],
) -> tuple[tuple[str, str], ...]:
    return tuple(
        (name, value) for name, value in attrs if value and name in _NAMING_ATTRIBUTES
    )


@lru_cache(maxsize=4096)
def _extract_hints(
    tag: str, names: tuple[tuple[str, str], ...]
) -> tuple[bool, bool, int]:
    """Return an element's content hint, boilerplate hint and bitmask of hashed attribute words.

    A custom element's tag is treated as a class name. Ids are often generated from heading text,
    so an id only counts toward the boilerplate hint if it contains no topic words and the element
    is not itself a heading.
    """
    kind, words, hint_words = _KIND_OF_TAG.get(tag), set(), set()
    for attribute, value in [*names, ("class", tag if "-" in tag else "")]:
        attr_words = {
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", value)
            )
        }
        is_structural = all(
            map(
                _COMPOUND_BOILERPLATE_PATTERN.fullmatch,
                attr_words - _LAYOUT_WORDS - _CONTENT_WORDS,
            )
        )
        words |= attr_words
        if attribute != "id" or (
            is_structural and kind not in (NodeKind.TITLE, NodeKind.HEADING)
        ):
            hint_words |= attr_words
    if kind in (NodeKind.TITLE, NodeKind.HEADING, NodeKind.TABLE):
        hint_words -= _ARTICLE_PART_WORDS
    bitmask = sum({1 << zlib.crc32(word.encode()) % NAME_BITS for word in words})
    return (
        bool(words & _CONTENT_WORDS),
        any(map(_COMPOUND_BOILERPLATE_PATTERN.fullmatch, hint_words)),
        bitmask,
    )
