"""Per-row array expressions that run in near-linear time in the array length.

A *span* is a struct of a zero-based ``start`` and an exclusive ``end``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from lumbung.functions.lists import bind_once


def span(start: Column, end: Column) -> Column:
    """Build a span struct."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def empty_if_null(array: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(array, F.array())


def prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums with a Hillis-Steele scan, doubling the stride at each step."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def build_step_indices(numbers: Column) -> Column:
        return sequence(lit(0), log2(size(numbers) + 1).cast("int"))

    return bind_once(
        values,
        lambda numbers: aggregate(build_step_indices(numbers), numbers, scan_step),
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous
    end.
    """

    def merge_sorted(bounds: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return coalesce(
                get(bounds, i)["start"] > get(bounds, i - 1)["end"], lit(True)
            )

        starts = F.filter(bounds["start"], lambda _, i: has_gap_before(i))
        ends = F.filter(bounds["end"], lambda _, i: has_gap_before(i + 1))
        return zip_with(starts, ends, span)

    def sort_bounds(unsorted: Column) -> Column:
        return zip_with(
            sort_array(unsorted["start"]), sort_array(unsorted["end"]), span
        )

    return bind_once(bind_once(spans, sort_bounds), merge_sorted)


def total_span_length(spans: Column | str) -> Column:
    """Sum the lengths of non-overlapping spans."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, s: acc + s["end"] - s["start"]
    )


def span_gaps(spans: Column, length: Column) -> Column:
    """Return the n + 1 gaps around n merged spans; the first and last may be empty."""
    starts = array_prepend(spans["end"], 0)
    return zip_with(starts, array_append(spans["start"], length), span)


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove merged spans from a binary value."""

    def concat_gaps(value: Column) -> Column:
        def slice_gap(gap: Column) -> Column:
            return value.substr(gap["start"] + 1, gap["end"] - gap["start"]).cast(
                "string"
            )

        return array_join(
            transform(span_gaps(spans, F.length(value)), slice_gap), ""
        ).cast("binary")

    return bind_once(data, concat_gaps)
