"""Exact arithmetic on integer and decimal columns."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    rint,
    sequence,
    try_divide,
    when,
)

MONEY_TOTAL = "decimal(38,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def rounded_quotient(
    dividend: Column | str, divisor: Column | str, places: int
) -> Column:
    """Divide integers or decimals and round once, half away from zero, to at most 5 places.

    Spark's decimal division already rounds, to as few as six places, so rounding its result
    again can be off by one in the last digit. To avoid double rounding, the quotient is first
    truncated to ``places + 1`` places. Returns null if the divisor is zero.
    """
    if not 0 <= places <= 5:
        raise ValueError(f"places must be from 0 to 5, not {places}")
    divisor = _to_column(divisor)
    scale_factor = Decimal(10 ** (places + 1))
    scaled = _to_column(dividend) * lit(scale_factor)
    truncated = (scaled - scaled % divisor) / divisor
    return when(divisor != 0, F.round(truncated * lit(1 / scale_factor), places))


def percent(part: Column | str, total: Column | str, places: int = 2) -> Column:
    """Return 100 * part / total, rounded half away from zero, or null if the total is zero."""
    return rounded_quotient(_to_column(part) * lit(Decimal(100)), total, places)


def share_percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, from 0.00 to 100.00."""
    return percent(part, total).cast("decimal(5,2)")


def ratio(dividend: Column | str, divisor: Column | str, scale: int = 0) -> Column:
    """Divide two values with at most ``scale`` decimal places, returning a double.

    Both are scaled to integers first. Doubles represent those exactly up to 2**53, so equal
    ratios such as 0.3 / 0.1 and 3 / 1 produce the same double and tie in a ranking. Returns null
    if the divisor is zero.
    """
    scale_factor = lit(Decimal(10**scale))
    return try_divide(
        (_to_column(dividend) * scale_factor).cast("double"),
        (_to_column(divisor) * scale_factor).cast("double"),
    )


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero, preserving the data type."""
    return coalesce(value, lit(0).cast("tinyint"))


def to_integer_cents(amount: Column | str) -> Column:
    """Round a floating-point amount to integer cents, based on its string representation.

    Returns null beyond 18 digits. Spark casts to decimal via a string, so amounts that are already
    whole cents take a fast path that skips the cast.
    """
    amount = _to_column(amount)
    cents = rint(amount * 100)
    is_whole_cents = (F.abs(amount) < 1e13) & (cents / 100 == amount)
    rounded = amount.try_cast("decimal(18,2)") * 100
    return when(is_whole_cents, cents.cast("bigint")).otherwise(rounded.cast("bigint"))


def to_money_decimal(amount: Column | str) -> Column:
    """Convert a floating-point amount to ``decimal(18,2)``, rounding like ``to_integer_cents``."""
    return (to_integer_cents(amount) * lit(Decimal("0.01"))).cast("decimal(18,2)")


def clamp(value: Column | str, low: int, high: int) -> Column:
    """Clamp a value to the range ``low``..``high``, preserving nulls."""
    value = _to_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def bucketize(
    value: Column | str, lower_bounds: Sequence[tuple[int, str]], below: str
) -> Column:
    """Return the label of the highest lower bound <= ``value``, or ``below`` if there is none."""
    value = _to_column(value)
    case_expr = when(value.isNull(), None)
    for bound, label in sorted(lower_bounds, reverse=True):
        case_expr = case_expr.when(value >= bound, label)
    return case_expr.otherwise(below)


def array_sum(values: Column | str, result_type: str) -> Column:
    """Sum an array's non-null elements as ``result_type``, returning null if there are none."""
    return aggregate(
        values,
        lit(None).cast(result_type),
        lambda acc, x: coalesce(acc + x, acc, x).cast(result_type),
    )


def ascending_sequence(first: Column | int, last: Column | int) -> Column:
    """Return the integers from ``first`` to ``last``, or an empty array if ``first > last``."""
    first, last = lit(first), lit(last)
    return when(first <= last, sequence(first, last)).otherwise(array())
