"""Insert, update and delete semantics as DataFrame transformations. Callers write the results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, struct, when
from pyspark.sql.types import StructType

from lumbung.operators.joins import lookup
from lumbung.operators.ordered import Order, add_row_numbers
from lumbung.sources.warehouse import REJECT_REASON


def conform_to_schema(
    rows: DataFrame, schema: str, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Select, reorder and cast columns to match a DDL ``schema``.

    Missing columns are filled from ``defaults``; nulls in existing columns are preserved.
    Raises ``ValueError`` if a missing column has no default.
    """
    defaults, input_cols = defaults or {}, set(rows.columns)
    fields = StructType.fromDDL(schema).fields
    missing_cols = [
        field.name for field in fields if field.name not in input_cols | set(defaults)
    ]
    if missing_cols:
        raise ValueError(
            f"columns without a default are missing: {', '.join(missing_cols)}"
        )
    with_defaults = rows.withColumns(
        {c: lit(v) for c, v in defaults.items() if c not in input_cols}
    )
    return with_defaults.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in fields
        )
    )


def deduplicate_by_key(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Keep the row with the lowest ``order`` per key. Each task shuffles only one row per key."""
    non_key_cols = [column for column in rows.columns if column not in key]
    deduplicated = rows.groupBy(*key).agg(
        min_by(struct(*non_key_cols), order).alias("_first")
    )
    return deduplicated.select(*key, "_first.*").select(*rows.columns)


def select_new_rows(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str], order: str
) -> DataFrame:
    """Return the first incoming row for each new key, like ``ON CONFLICT DO NOTHING``."""
    deduplicated = deduplicate_by_key(incoming, key, order)
    return deduplicated.join(existing.select(*key), list(key), "left_anti").select(
        *incoming.columns
    )


def delete_matching(
    rows: DataFrame, doomed: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop the rows whose key is in ``doomed``. Apply to child tables to cascade a delete."""
    return lookup(rows, doomed.select(*key).distinct(), key, "left_anti")


def assign_surrogate_keys(
    validated: DataFrame, order: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive surrogate keys in ``order``. Rows with a ``reject_reason`` get null."""
    is_accepted = col(REJECT_REASON).isNull()
    numbered = add_row_numbers(validated, [~is_accepted, *order], output_col, start)
    return numbered.withColumn(output_col, when(is_accepted, col(output_col)))
