"""Helpers for array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark otherwise re-evaluates an expression referenced inside a lambda for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
