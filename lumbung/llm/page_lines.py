"""Parse HTML into one line per text block, plus an outline of the page's block elements.

Many pages are served on a single line, so lines are split on tags rather than source line breaks.
The parser is lenient: it tolerates missing or unmatched end tags and truncated input.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Matches comments, elements whose content is not page text, declarations, and tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>?"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|hidden|id|role|style")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Layout containers, block elements (which break the line), and void elements (no content).
_LAYOUT_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header main menu nav section "
    "td".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | frozenset(
    "address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr legend "
    "li ol p pre summary table th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_LANDMARK_TAGS = frozenset(["article", "main"])
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}

# Elements implicitly closed by a sibling with the same tag, and controls and media (no page text).
_AUTO_CLOSING_TAGS = frozenset("a dd dt li option p td th tr".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)

# Elements whose class, id and role are not useful for classifying them.
_IGNORE_NAMES_TAGS = frozenset("body html main h1 h2 h3 h4 h5 h6".split())

# Class, id and role tokens: advert markers, content markers, tokens allowed in a content name, and
# tokens indicating that the name describes a state or topic rather than the element itself.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
CONTENT_WORDS = frozenset("article entry post story".split())
_CONTENT_NAME_WORDS = CONTENT_WORDS.union("blog body content main text".split())
_STATE_WORDS = frozenset(
    "category closed disabled enabled has is no open tag with without".split()
)

_EMPTY_SET: frozenset[str] = frozenset()


class Element:
    """An HTML element with its line range and its enclosing layout container (``box``).

    ``names`` holds an (attribute, tokens) pair for each class, id and role. ``piece`` is the
    nearest container marked as content, either this element or an ancestor. ``landmarks`` records
    which of the tags ``article`` and ``main`` occur on this element or its descendants.
    """

    def __init__(
        self, tag: str, raw_attrs: str, box: "Element | None", start_line: int
    ):
        self.tag = tag
        self.box = box
        self.is_box = tag in _LAYOUT_TAGS
        self.first = self.end = start_line
        self.is_hidden = False
        self.classes = None
        self.names = ()
        self.words = self.landmarks = _EMPTY_SET
        self.piece = box and box.piece
        # Skip attribute parsing where possible: most tags have no attributes, or only a URL.
        if raw_attrs and _RELEVANT_ATTRIBUTE.search(raw_attrs.lower()):
            self._read_attributes(raw_attrs)
        if tag in _LANDMARK_TAGS:
            self.landmarks, self.piece = frozenset([tag]), self

    @property
    def is_body(self) -> bool:
        """Whether this is the ``body`` element or the document root."""
        return self.tag in ("", "body")

    def _read_attributes(self, raw_attrs: str) -> None:
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        self.is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        self.classes = attrs.get("class")
        if self.tag in _IGNORE_NAMES_TAGS:
            return
        self.names = _tokenize_attribute_values(attrs)
        is_candidate = self.is_box and (not self.piece or self.piece.tag == "main")
        self.words = _EMPTY_SET.union(*[words for _, words in self.names])
        if is_candidate and any(
            w & CONTENT_WORDS and w <= _CONTENT_NAME_WORDS for _, w in self.names
        ):
            self.piece = self


class Line(NamedTuple):
    """A block's text with its non-link ``length``, ``links`` count, heading level and container."""

    text: str
    length: int
    links: int
    level: int
    box: Element


class PrefixSums:
    """Prefix sums of a per-line value, for range-sum queries over lines."""

    def __init__(self, values: Iterable[int]):
        self._before = [0, *accumulate(values)]

    def __call__(self, start: int, end: int) -> int:
        return self._before[end] - self._before[start]

    def of(self, element: Element) -> int:
        """Return the sum over an element's lines."""
        return self(element.first, element.end)


class Page:
    """A parsed page: its text ``lines`` and its block ``elements`` in document order, root first.

    Controls, inline adverts and inline hidden text are stripped along with the markup.
    """

    def __init__(self, html: str):
        self.lines: list[Line] = []
        self.elements = [Element("", "", None, 0)]
        self._open, self._boxes = self.elements[:], self.elements[:]
        self._depth = defaultdict(int, {"": 1})
        self._fragments: list[str] = []
        self._unlinked: list[str] = []
        self._level, self._muted_by = 0, None

        position = 0
        for markup in _MARKUP.finditer(html):
            start, end = markup.span()
            if position < start:
                self._add_text(html[position:start])
            position = end
            _, closing_slash, name, raw_attrs = markup.groups()
            if not name:
                continue
            if (tag := name.lower()) in _BLOCK_TAGS:
                if self._fragments:
                    self._end_line()
                self._level = 0 if closing_slash else _HEADING_LEVELS.get(tag, 0)
            if closing_slash:
                if self._depth[tag]:
                    self._end(tag)
            elif tag not in _VOID_TAGS and (tag == "a" or not raw_attrs.endswith("/")):
                self._begin(tag, raw_attrs)
        self._add_text(html[position:])
        self._end_line()
        self._end("")

    def is_whole(self, element: Element) -> bool:
        """Return whether the element spans the entire page."""
        return element.is_body or element.end - element.first == len(self.lines)

    def _add_text(self, raw_text: str) -> None:
        if (
            raw_text
            and not self._muted_by
            and (self._fragments or not raw_text.isspace())
        ):
            text = _decode_entities(raw_text)
            self._fragments.append(text)
            if not self._depth["a"]:
                self._unlinked.append(text)

    def _end_line(self) -> None:
        fragments = self._fragments
        unlinked = self._unlinked
        self._fragments, self._unlinked = [], []
        if not (text := "".join(fragments).strip()):
            return
        # Space is the only printable whitespace, so already normalised text can skip the split.
        if "  " in text or not text.isprintable():
            text = " ".join(text.split())
        length = len(text)
        n_links = len(fragments) - len(unlinked)
        if n_links and self._level != 1:
            length = sum(map(str.isalnum, "".join(unlinked))) if unlinked else 0
            length = length or int(self._level > 0)
        self.lines.append(Line(text, length, n_links, self._level, self._boxes[-1]))

    def _begin(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block and self._depth["p"]:
            self._end("p")
        if self._open[-1].tag == tag and tag in _AUTO_CLOSING_TAGS:
            self._end(tag)
        element = Element(tag, raw_attrs, self._boxes[-1], len(self.lines))
        self._open.append(element)
        self._depth[tag] += 1
        if element.is_box:
            self._boxes.append(element)
        if is_block:
            self.elements.append(element)
        elif tag != "html" and not self._muted_by:
            skip_text = (
                tag in _NON_TEXT_TAGS
                or element.is_hidden
                or element.words & ADVERT_WORDS
            )
            self._muted_by = element if skip_text else None

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        while True:
            element = self._open.pop()
            if self._fragments and element.tag in _BLOCK_TAGS:
                self._end_line()
            if element.is_box:
                self._boxes.pop()
            if element is self._muted_by:
                self._muted_by = None
            self._depth[element.tag] -= 1
            element.end = len(self.lines)
            if element.landmarks and self._open:
                self._open[-1].landmarks |= element.landmarks
            if element.tag == tag:
                return


def _tokenize_attribute_values(
    attributes: dict[str, str],
) -> list[tuple[str, frozenset[str]]]:
    """Split each class, id and role into words, skipping names that describe a state or topic."""
    names = []
    for attribute in ("class", "id", "role"):
        for name in attributes.get(attribute, "").split():
            words = frozenset(map(str.lower, _NAME_PARTS.findall(name)))
            if words.isdisjoint(_STATE_WORDS):
                names.append((attribute, words))
    return names


def _decode_entities(raw_text: str) -> str:
    """Decode HTML character references, truncating overlong decimal ones before parsing them."""
    if "&" not in raw_text:
        return raw_text
    return unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", raw_text))
