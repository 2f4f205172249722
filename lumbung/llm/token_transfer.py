"""Transfer per-token values from one tokenizer to another using their alignment groups.

A group covers the same bytes on both sides, so values such as a teacher's log probabilities or a
loss mask can be mapped group by group. The arguments are columns of aligned documents: an array
with one value per token, and the ``a_cuts`` and ``b_cuts`` returned by ``align_tokens``. Either
side can be the source. The cost is linear in the number of tokens, and no shuffle is needed.

A document without tokens yields an empty array. The result is null if the values array is null or
its length differs from the token count. A null element makes its whole group null.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_size,
    coalesce,
    flatten,
    get,
    lit,
    sequence,
    transform,
    when,
)


def sum_by_group(values: str, cuts: str) -> Column:
    """Sum each group's values. Token log probabilities sum to that of the group's bytes."""
    return _aggregate_groups(
        values, cuts, lit(0.0), lambda total, value: total + value.cast("double")
    )


def transfer_amounts(values: str, from_cuts: str, to_cuts: str) -> Column:
    """Split each group's sum evenly across its target tokens, preserving the total."""
    return _distribute_to_tokens(
        sum_by_group(values, from_cuts), to_cuts, lambda total, size: total / size
    )


def transfer_flags(flags: str, from_cuts: str, to_cuts: str) -> Column:
    """Flag every target token whose group has a flagged source token, covering all flagged bytes."""
    flag_counts = _aggregate_groups(
        flags, from_cuts, lit(0), lambda count, flag: count + flag.cast("int")
    )
    return _distribute_to_tokens(flag_counts, to_cuts, lambda count, size: count > 0)


def _aggregate_groups(
    values: str,
    cuts: str,
    initial_value: Column,
    merge: Callable[[Column, Column], Column],
) -> Column:
    # Look up tokens by index, because slicing would copy the whole array for every group.
    def aggregate_group(end: Column, group_index: Column) -> Column:
        token_indices = sequence(_first_token_index(cuts, group_index), end - 1)
        return aggregate(
            token_indices, initial_value, lambda acc, i: merge(acc, get(values, i))
        )

    is_one_per_token = array_size(values) == _first_token_index(cuts, array_size(cuts))
    return when(is_one_per_token, transform(cuts, aggregate_group))


def _distribute_to_tokens(
    group_values: Column, cuts: str, value_fn: Callable[[Column, Column], Column]
) -> Column:
    """Assign each token the result of ``value_fn`` applied to its group's value and token count."""

    def expand_group(value: Column, group_index: Column) -> Column:
        size = get(cuts, group_index) - _first_token_index(cuts, group_index)
        return array_repeat(value_fn(value, size), size)

    return flatten(transform(group_values, expand_group))


def _first_token_index(cuts: str, group_index: Column) -> Column:
    return coalesce(get(cuts, group_index - 1), lit(0))
