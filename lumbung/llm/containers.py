"""Select the container to search for an article's rising and falling score segments.

A box (block-level element) either continues the text of its parent box, as sections and columns of
paragraphs do, or is standalone. Lines from boxes that continue one another are grouped into a
*run*. The article is the run that ranks highest by title, content markup and text length.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from lumbung.llm.page_lines import Element, Page, PrefixSums

# Maximum number of lines in a title block, including its byline or tagline.
_TITLE_LINES = 3


class Container(NamedTuple):
    """An article's line range and the index of its ``longest`` line. ``marked`` means the markup
    declares it as content; ``bounded`` means it is known to end where the article ends.
    """

    first: int
    end: int
    longest: int
    marked: bool
    bounded: bool


class _LineRun(NamedTuple):
    box: Element
    lines: list[int]
    volume: int
    is_doubted: bool


class PageLayout:
    """Analyze a page's boxes using its line ``lengths`` and their prefix sums' ``rising_segments``.

    Text shorter than ``brief`` may be a title, a byline or a tagline.
    """

    def __init__(
        self,
        page: Page,
        lengths: list[int],
        rising_segments: Sequence[tuple],
        brief: int,
    ):
        self._page = page
        self._lengths = lengths
        self._brief = brief
        self._volume = PrefixSums(lengths)
        self._count = PrefixSums(map(bool, lengths))
        self._levels = [
            line.level if length else 0 for line, length in zip(page.lines, lengths)
        ]
        self._site_names = self._find_site_names(rising_segments)
        self._headings = {
            level: PrefixSums(line_level == level for line_level in self._levels)
            for level in sorted(set(self._levels) - {0})
        }
        self._loose_text = Counter()
        for line, length in zip(page.lines, lengths):
            self._loose_text[line.box] += 0 if line.level else length
        self._boxes = [
            box for box in page.elements[1:] if box.is_box and self._count.of(box)
        ]
        self._alike = Counter(
            (box.box, box.classes) for box in self._boxes if box.classes
        )

        self._title = (
            self._levels.index(min(self._headings)) if self._headings else None
        )
        self._titled_box = page.lines[self._title].box if self._headings else None
        while self._titled_box and self._is_title_block(self._titled_box):
            self._titled_box = self._titled_box.box

    def article(self, boilerplate_depths: list[int]) -> Container | None:
        """Find the article, given the number of suspected boilerplate ranges around each line."""
        if not (best := self._best(self._runs(boilerplate_depths))):
            return None
        box = best.box
        first = best.lines[0]
        end = best.lines[-1] + 1
        headline = next((i for i in best.lines if self._levels[i] == 1), None)
        if headline is None:
            first = self._title_before(first)
        elif not box.piece and self._volume(first, headline) < self._volume(
            headline, end
        ):
            first = headline
        while end < box.end and not self._lengths[end]:
            end += 1
        longest = max(best.lines, key=self._lengths.__getitem__)
        return Container(first, end, longest, bool(box.piece), self._is_bounded(box))

    def _find_site_names(self, rising_segments: Sequence[tuple]) -> set[int]:
        """Find headlines separated from the text by a score drop. Demote lone ones to level 0."""
        site_names = set()
        for (start, end, _), (next_start, _, _) in pairwise(rising_segments):
            for i in (
                range(start, end) if self._volume(start, end) < self._brief else ()
            ):
                box = self._page.lines[i].box
                next_box = self._page.lines[next_start].box
                is_separate = box.end <= next_start and self._page.is_whole(box.box)
                has_new_title = self._levels[next_start] and (
                    next_box.tag,
                    next_box.box,
                ) != ("section", box)
                if (
                    self._levels[i] == 1
                    and not box.piece
                    and (is_separate or has_new_title)
                ):
                    site_names.add(i)
                    self._levels[i] = int(self._count(start, end) > 1)
        return site_names

    def _runs(self, boilerplate_depths: list[int]) -> list[_LineRun]:
        """Group lines into runs. Top-level one-line boxes form a run separate from unboxed text."""
        run_keys = {self._page.elements[0]: (self._page.elements[0], "loose")}
        for box in self._boxes:
            is_paragraph = self._count.of(box) == 1 and not box.piece
            own_key = (box.box, "boxed") if is_paragraph else (box, "loose")
            run_keys[box] = run_keys[box.box] if self._continues(box) else own_key
        lines_by_run: dict[tuple, list[int]] = {}
        for i, line in enumerate(self._page.lines):
            if not self._lengths[i]:
                continue
            is_lone_site_name = i in self._site_names and not self._levels[i]
            if (
                not is_lone_site_name
                or self._is_bounded(line.box)
                and self._count.of(line.box) > 1
            ):
                lines_by_run.setdefault(
                    (*run_keys[line.box], boilerplate_depths[i]), []
                ).append(i)
        return [
            _LineRun(box, lines, sum(self._lengths[i] for i in lines), depth > 0)
            for (box, _, depth), lines in lines_by_run.items()
        ]

    def _best(self, runs: list[_LineRun]) -> _LineRun | None:
        """Pick the best run longer than a tagline: prefer a headline, then markup, then a title."""

        def has_headline(run: _LineRun) -> bool:
            return len(run.lines) > 1 and any(self._levels[i] == 1 for i in run.lines)

        def score_run(run: _LineRun) -> int:
            markup_score = run.box.piece is not None and 1 + (
                run.box.piece.tag != "main"
            )
            is_embedded = largest.lines[0] < run.lines[0] < largest.lines[-1]
            has_title = (
                len(run.lines) > 1
                and self._levels[run.lines[0]] > 0
                and not is_embedded
            )
            return 4 * has_headline(run) + markup_score + has_title - 2 * run.is_doubted

        def rank_key(run: _LineRun) -> tuple:
            baseline = (
                largest.volume
                if not has_headline(run)
                else 0 if run.box.piece else max_multiline_length
            )
            return (
                run.volume >= min(self._brief, baseline / 4),
                score_run(run),
                run.volume,
            )

        candidates = [
            run
            for run in runs
            if not run.is_doubted or has_headline(run) or run.box.piece
        ]
        largest = max(candidates, key=lambda run: run.volume, default=None)
        max_multiline_length = max(
            (run.volume for run in candidates if len(run.lines) > 1), default=0
        )
        best = max(candidates, key=rank_key, default=None)
        if best and (score_run(best) > 0 or best.is_doubted):
            return best
        min_length = max(self._brief, 2 * best.volume if best else 0)
        fallbacks = (
            run for run in runs if len(run.lines) > 1 and run.volume >= min_length
        )
        return max(fallbacks, key=lambda run: run.volume, default=best)

    def _continues(self, box: Element) -> bool:
        parent, n_lines = box.box, self._count.of(box)
        if box.tag in ("article", "main"):
            return False
        in_content = parent.piece and not (
            box.piece is box and parent.piece.tag == "main"
        )
        is_section_or_cell = box.tag == "section" or (box.tag, n_lines) == ("td", 1)
        if in_content or is_section_or_cell or self._is_title_block(box):
            return True
        if self._is_bounded(parent):
            return not self._stands_alone(box)
        # An unbounded parent extends to the end of the page, so require a consistent text layout.
        follows_title = (
            parent is self._titled_box and self._title < box.first and n_lines > 1
        )
        level = self._levels[box.first]
        if level and self._alike[parent, box.classes] > 1:
            return True
        return follows_title and (
            level > 1 or not level and self._loose_text[parent] < self._brief
        )

    def _top_level_in(self, box: Element) -> int:
        """Return the parent's top heading level if the box has all those headings (or any h1), else 0."""
        for level, count in self._headings.items():
            if parent_count := count.of(box.box):
                return (
                    level
                    if count.of(box) == parent_count or level == 1 and count.of(box)
                    else 0
                )
        return 0

    def _stands_alone(self, box: Element) -> bool:
        """Check for a titled box not continued by unboxed text, same-class siblings or sections."""
        parent, level = box.box, self._top_level_in(box)
        if not level or self._count.of(box) == 1:
            return False
        subheadings = self._headings.get(level + 1)
        is_continued = (
            self._loose_text[parent] >= self._brief
            or self._alike[parent, box.classes] > 1
        )
        is_continued = (
            is_continued or bool(subheadings) and subheadings(box.end, parent.end) > 1
        )
        is_near_start = self._volume(parent.first, box.first) < max(
            self._brief, self._volume.of(box)
        )
        return not is_continued and (level == 1 or is_near_start)

    def _is_title_block(self, box: Element) -> bool:
        length = self._volume.of(box)
        remaining = self._volume(box.end, len(self._lengths))
        is_short = self._count.of(box) <= _TITLE_LINES and length < min(
            self._brief, remaining / 2
        )
        has_site_name = any(
            i in self._site_names for i in range(box.first, box.end)[:_TITLE_LINES]
        )
        return is_short and not has_site_name and self._top_level_in(box) > 0

    def _is_bounded(self, box: Element) -> bool:
        is_titled = box is self._titled_box and not box.is_body
        return bool(box.piece) or is_titled or not self._page.is_whole(box)

    def _title_before(self, first: int) -> int:
        """Return the index of a headline just before the run, or ``first`` if there is none."""
        preceding = [i for i in range(first) if self._lengths[i]][-_TITLE_LINES:]
        for i in reversed(preceding):
            is_nearby_headline = (
                self._levels[i] == 1 and self._volume(i, first) < self._brief
            )
            is_eligible = self._page.lines[i].box.piece or not self._levels[first]
            if is_nearby_headline and is_eligible and i not in self._site_names:
                return i
        return first
