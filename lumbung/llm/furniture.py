"""Detect page boilerplate such as menus, notices and reader comments.

Some tags always indicate boilerplate. Class, id and role names are scored by keyword strength, then
adjusted for link density and for whether the element looks like an article section. Elements that
might only wrap the article are flagged and resolved once the article has been found.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from lumbung.llm.page_lines import (
    ADVERT_WORDS,
    CONTENT_WORDS,
    Element,
    Page,
    PrefixSums,
)

_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

# Other elements are candidates only if they have a class, id or role, or are hidden.
_CANDIDATE_TAGS = _BOILERPLATE_TAGS.union(["article", "form", "header"])

# Keywords in a class, id or role. Comment keywords mark comment sections, strong ones almost always
# mean boilerplate, weak ones are also common words, and the remaining known ones are neutral.
_COMMENT_KEYWORDS = frozenset("comment commentlist comments disqus".split())
_STRONG_KEYWORDS = (ADVERT_WORDS | _COMMENT_KEYWORDS).union(
    "alertdialog banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies "
    "footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice pagination "
    "popup sidebar signup subscribe toolbar topbar".split()
)
_WEAK_KEYWORDS = frozenset(
    "alert copyright dialog discussion foot login pager recommended related replies reply respond "
    "search share sharing side social widget".split()
)
_KNOWN_KEYWORDS = (_STRONG_KEYWORDS | _WEAK_KEYWORDS).union(
    "area articles bar block box buttons col column left links list posts right stories".split()
)

# Comment section headings in English, German, French and Spanish. The ``bare`` group captures a
# single word that could also be the heading of an article section.
_COMMENTS_PATTERN = (
    "(?:comments?|replies|responses|kommentare|commentaires|comentarios)"
)
_COMMENTS_HEADING = re.compile(
    rf"(?:(?P<bare>{_COMMENTS_PATTERN})|(?:\d+ |(?:reader|user)s?'? )*{_COMMENTS_PATTERN}(?: ?\(\d+\))?):?"
    r"|leave a (?:comment|reply)",
    re.IGNORECASE,
)


class Boilerplate(NamedTuple):
    """A line range to exclude, unless ``may_wrap`` is set and the range contains the article."""

    first: int
    end: int
    may_wrap: bool


def find_boilerplate(page: Page) -> list[Boilerplate]:
    """Return a page's boilerplate line ranges, which may be nested."""
    plain_chars = PrefixSums(line.length for line in page.lines)
    link_chars = PrefixSums(len(line.text) - line.length for line in page.lines)
    prose_lines = PrefixSums(not line.level and line.length > 0 for line in page.lines)
    titles = PrefixSums(
        line.level == 1 and not _COMMENTS_HEADING.fullmatch(line.text)
        for line in page.lines
    )

    ranges = list(_find_comment_sections(page))
    candidates = (
        e
        for e in page.elements[1:]
        if e.names or e.is_hidden or e.tag in _CANDIDATE_TAGS
    )
    for element in (e for e in candidates if e.first < e.end):
        line_range = (element.first, element.end)
        container = element.box.piece
        is_titled = titles.of(element) > 0 or "main" in element.landmarks
        score = _score_element_names(element, page) if element.names else 0
        score += score > 0 and plain_chars.of(element) < 2 * link_chars.of(element)
        is_nested_article = (
            element.tag == "article" and container and container.tag == "article"
        )

        if (
            element.tag in _BOILERPLATE_TAGS
            or element.is_hidden
            or _is_page_header(element, page)
        ):
            has_most_text = 2 * plain_chars.of(element) > plain_chars.of(
                page.elements[0]
            )
            ranges.append(Boilerplate(*line_range, is_titled and has_most_text))
        elif is_nested_article and prose_lines(container.first, element.first):
            ranges.append(Boilerplate(*line_range, is_titled))
        elif element.tag == "form":
            ranges.append(Boilerplate(*line_range, True))
        elif score >= 2 and not (container and is_titled):
            could_wrap = score < 3 or element.landmarks
            is_comment = not element.words.isdisjoint(_COMMENT_KEYWORDS)
            ranges.append(
                Boilerplate(
                    *line_range, is_titled or bool(could_wrap) and not is_comment
                )
            )
    return ranges


def _score_element_names(element: Element, page: Page) -> int:
    """Return the highest name score: 2 for a strong keyword or 1 for a weak one, plus 1 if all its
    words are known. A section's id is discounted because it often repeats the section title.
    """

    def score_words(words: frozenset[str]) -> int:
        base_score = (
            2 if words & _STRONG_KEYWORDS else 1 if words & _WEAK_KEYWORDS else 0
        )
        return base_score and base_score + (words <= _KNOWN_KEYWORDS)

    heading, *body = page.lines[element.first : min(element.first + 2, element.end)]
    is_section = any(
        heading.level and not line.level and line.box is element for line in body
    )
    discount = is_section + (is_section and _has_next_section(element, page))
    max_score = max(
        score_words(words) - discount * (attribute == "id")
        for attribute, words in element.names
    )
    return max_score - (element.piece is element)


def _has_next_section(element: Element, page: Page) -> bool:
    return any(
        line.level
        and line.box.box is element.box
        and line.box.tag == element.tag == "section"
        for line in page.lines[element.end : element.end + 1]
    )


def _is_page_header(element: Element, page: Page) -> bool:
    """Check whether an element is a site header rather than the title of the text that follows."""
    box = element.box
    if (
        "header" not in (element.tag, *element.words)
        or box.piece
        or element.words & CONTENT_WORDS
    ):
        return False
    if box.is_body or element.end == box.end or not page.lines[element.first].level:
        return True
    next_line = page.lines[element.end]
    starts_section = (
        next_line.box.tag == "section"
        and next_line.box.box is box
        and next_line.level > 1
    )
    is_text = (
        next_line.length
        and not next_line.level
        and (next_line.box is box or not page.is_whole(box))
    )
    return not (starts_section or is_text)


def _find_comment_sections(page: Page) -> Iterator[Boilerplate]:
    """Yield the range from each comments heading to the end of its box. A one-word heading counts
    only if no section follows; "replies" or "responses" also needs the next line in another box.
    """
    next_level: dict[Element, int] = {}
    for i in reversed(range(len(page.lines))):
        text, _, _, level, box = page.lines[i]
        if level > 1 and (match := _COMMENTS_HEADING.fullmatch(text)):
            next_in_same_box = any(
                line.box is box for line in page.lines[i + 1 : i + 2]
            )
            section_follows = next_level.get(
                box, level + 1
            ) <= level or _has_next_section(box, page)
            if not match["bare"] or not (
                section_follows or next_in_same_box and text.lower().startswith("re")
            ):
                yield Boilerplate(i, box.end, False)
        elif level:
            next_level[box] = min(level, next_level.get(box, level))
