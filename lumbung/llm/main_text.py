"""Main-text extraction from web pages based on line-block text density.

After markup is stripped, line lengths are summed over a sliding window; links and boilerplate
count as blank lines. The sum reaches a threshold (``surge``) where body text begins and drops to
zero where it ends. The article is the text from the first region that reaches the threshold to the
end of the last region in its container, excluding the gaps between regions.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from lumbung.llm.containers import Container, PageLayout
from lumbung.llm.corpus import (
    KeepColumns,
    pack_passthrough_columns,
    repartition_if_small,
    text_bytes,
)
from lumbung.llm.furniture import Boilerplate, find_boilerplate
from lumbung.llm.page_lines import Line, Page
from lumbung.llm.tasks import map_rows, decode_utf8


class DenseRegion(NamedTuple):
    """A range of lines with non-zero window sums, and whether any sum reaches the threshold."""

    start: int
    end: int
    surges: bool


@dataclass(frozen=True)
class LineBlocks:
    """Main-text extractor that finds dense regions with a sliding window over line lengths.

    Attributes:
        window: The number of lines in the sliding window.
        surge: The window-sum threshold that marks the start of body text. If a page never
            reaches it, the page's maximum sum is used instead.
    """

    window: int = 3
    surge: int = 80

    def __post_init__(self):
        if self.window < 1 or self.surge < 1:
            raise ValueError("window and surge must be positive")

    def main_text(self, html: str) -> str:
        """Return the article's text blocks in page order, one per line."""
        page = Page(html.removeprefix("\ufeff"))
        lines, boilerplate = page.lines, find_boilerplate(page)
        definite_coverage = _count_line_coverage(
            (span for span in boilerplate if not span.may_wrap), len(lines)
        )
        lengths = [
            0 if is_excluded else line.length
            for line, is_excluded in zip(lines, definite_coverage)
        ]
        regions = self.locate(lengths, self._heights(lines, lengths, definite_coverage))
        layout = PageLayout(page, lengths, regions, brief=self.window * self.surge)
        if not (
            container := layout.article(_count_line_coverage(boilerplate, len(lines)))
        ):
            return ""
        excluded_spans = (
            span
            for span in boilerplate
            if not span.first <= container.longest < span.end
        )
        container_slice = slice(container.first, container.end)
        lines, excluded = (
            lines[container_slice],
            _count_line_coverage(excluded_spans, len(lines))[container_slice],
        )
        regions = self._article_rises(lines, excluded, container)
        return "\n".join(
            line.text for region in regions for line in lines[region.start : region.end]
        )

    def locate(
        self, lengths: Sequence[int], heights: Sequence[int] | int = 1
    ) -> list[DenseRegion]:
        """Return the regions with non-zero window sums, counting each line ``heights`` times."""
        if not any(lengths):
            return []
        line_indices = np.arange(len(lengths)).repeat(heights)
        sums = np.convolve(
            np.array(lengths)[line_indices], np.ones(self.window, np.int64)
        )
        is_nonzero = np.concatenate(([False], sums > 0, [False]))
        (boundaries,) = (is_nonzero[1:] != is_nonzero[:-1]).nonzero()
        starts = boundaries[::2]
        lasts = boundaries[1::2] - self.window
        is_peak = np.maximum.reduceat(sums, starts) >= min(self.surge, sums.max())
        return list(
            map(
                DenseRegion,
                line_indices[starts].tolist(),
                (line_indices[lasts] + 1).tolist(),
                is_peak.tolist(),
            )
        )

    def _heights(
        self, lines: list[Line], lengths: list[int], excluded: list[int]
    ) -> list[int]:
        """Return each line's height: 1 for text, a full window for boilerplate, else 1 per link."""
        return [
            1 if length else self.window if is_excluded else max(line.links, 1)
            for line, length, is_excluded in zip(lines, lengths, excluded)
        ]

    def _article_rises(
        self, lines: list[Line], excluded: list[int], container: Container
    ) -> list[DenseRegion]:
        """Return the regions starting from the first that reaches the threshold. If the container
        is bounded only by the end of the page, stop after the last region that reaches it.

        Headings always reach the threshold, and links in the same box as body text do not end a region.
        """
        text_boxes = {
            line.box
            for line, is_excluded in zip(lines, excluded)
            if line.length and not is_excluded
        }

        def effective_length(i: int, line: Line) -> int:
            if line.level or i == 0 and container.marked:
                return max(line.length, self.surge)
            is_in_text = container.bounded and (
                line.box in text_boxes or line.box.tag == "td"
            )
            return max(line.length, is_in_text)

        lengths = [
            0 if excluded[i] else effective_length(i, line)
            for i, line in enumerate(lines)
        ]
        regions = self.locate(lengths, self._heights(lines, lengths, excluded))
        peak_indices = [i for i, region in enumerate(regions) if region.surges]
        return (
            regions[
                peak_indices[0] : None if container.bounded else peak_indices[-1] + 1
            ]
            if peak_indices
            else []
        )


def _count_line_coverage(spans: Iterable[Boilerplate], n_lines: int) -> list[int]:
    """Count the boilerplate spans that cover each line."""
    deltas = [0] * (n_lines + 1)
    for span in spans:
        deltas[span.first] += 1
        deltas[span.end] -= 1
    return list(accumulate(deltas[:-1]))


def extract_main_text(
    pages: DataFrame,
    method: LineBlocks = LineBlocks(),
    *,
    keep: KeepColumns = ("page_id", "url"),
) -> DataFrame:
    """Return the ``keep`` columns and the article ``text`` extracted from each row's ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are removed. Character references are decoded, and whitespace within a block is
    collapsed to a single space.

    A null, empty or boilerplate-only page produces an empty string. Long pages are processed in a
    single task, without truncation. If containers tie, the first is chosen as the article. Every
    input row produces a result, including duplicates and rows with a null ID. Other columns are
    ignored, regardless of their names. Empty input produces no rows.
    """
    html_df = repartition_if_small(pages).select(
        pack_passthrough_columns(keep), text_bytes("html").alias("html")
    )
    text_df = map_rows(
        html_df, lambda html: [method.main_text(decode_utf8(html))], "text string"
    )
    return text_df.select("carried.*", "text")
