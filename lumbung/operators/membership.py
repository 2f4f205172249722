"""SQL ``NOT IN`` with three-valued logic, for subqueries of any size.

Spark executes a null-aware ``NOT IN`` by broadcasting the entire subquery. This module instead
joins against the subquery's distinct values and a per-group flag for whether it contains a null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, isnull, lit, when

from lumbung.operators.joins import lookup
from lumbung.sources.scratch import materialize

_LIST = "_list"
_LISTED = "_is_listed"
_HAS_NULL = "_list_has_null"


def mark_not_in(
    rows: DataFrame,
    subquery: DataFrame,
    value_col: str,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with the result of ``value_col NOT IN (subquery)``, correlated on ``by``.

    The result is true if the correlated subquery is empty, even for a null value, and false if it
    contains the value. Otherwise it is null if the value is null or the subquery contains a null,
    and true in all other cases. Nulls in ``by`` never match. Duplicates in the subquery are ignored.
    """
    group_keys = list(by) or [_LIST]
    dummy_key = {} if by else {_LIST: lit(0)}
    values = (
        subquery.withColumns(dummy_key)
        .select(*group_keys, value_col)
        .dropna(subset=group_keys)
    )
    values = materialize(values.distinct())
    null_flags = materialize(
        values.groupBy(*group_keys).agg(bool_or(isnull(value_col)).alias(_HAS_NULL))
    )

    keyed = rows.withColumns(dummy_key)
    joined = lookup(
        keyed, values.withColumn(_LISTED, lit(True)), [*group_keys, value_col], "left"
    )
    is_absent = (
        when(col(_HAS_NULL).isNull(), True)
        .when(col(_LISTED), False)
        .when(col(value_col).isNotNull() & ~col(_HAS_NULL), True)
    )
    joined = lookup(joined, null_flags, group_keys, "left", skew_of=keyed)
    return joined.withColumn(output_col, is_absent).drop(_LIST, _LISTED, _HAS_NULL)


def where_not_in(
    rows: DataFrame, subquery: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Filter like ``WHERE value_col NOT IN (subquery)``, dropping false and null results."""
    return (
        mark_not_in(rows, subquery, value_col, "_is_absent", by)
        .filter("_is_absent")
        .drop("_is_absent")
    )
