"""Helpers for inlining short lists of constants, such as rules or months, as SQL literals."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

Constant = str | int | date | None


def sql_literal(value: Constant) -> str:
    """Format a value as a Spark SQL literal."""
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "NULL" if value is None else str(value)


def is_in_literals(column: str, values: Sequence[Constant]) -> Column:
    """Build an IN predicate. Unlike with ``isin``, dates bypass the JVM's time zone and calendar."""
    return expr(
        f"{column} IN ({', '.join(map(sql_literal, values))})" if values else "false"
    )


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence[Constant]], schema: str
) -> DataFrame:
    """Build a DataFrame from literals. Unlike ``createDataFrame``, this starts no Python worker."""
    structs = ", ".join(f"struct({', '.join(map(sql_literal, row))})" for row in rows)
    return spark.sql(
        f"SELECT inline(CAST(array({structs}) AS array<struct<{schema}>>))"
    )
