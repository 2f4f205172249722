"""Many-to-one joins that handle data skew in the join keys."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from lumbung.sources.scratch import materialize, materialize_counted

# Session config: target number of rows per task for a single key. Larger keys are salted.
HOT_KEY_ROWS_CONF = "spark.lumbung.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000

# Caps the size of the broadcast hot key list. Any other key accounts for under 1/10,000 of the
# rows and is still joined correctly, just without salting.
_MAX_HOT_KEYS = 10_000

# Hot key detection samples about this many rows per task-sized batch of input rows.
_SAMPLE_ROWS_PER_TASK = 25

_SALT, _SALTS = "_salt", "_salts"


def fits_broadcast(table: DataFrame) -> bool:
    """Check a table's estimated size against the session's broadcast threshold."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    The table is broadcast if it fits the broadcast threshold. Otherwise each hot key is salted
    across several tasks, and only the table's rows for those keys are replicated. Hot keys are
    detected from a small sample of the key columns; sampling affects partitioning but never the
    result. Falls back to a regular join if there are no hot keys.

    Args:
        on: Join keys, with the same names on both sides. All other column names must differ.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        match_nulls: Whether to compare keys with null-safe equality.
        skew_of: A cheaper DataFrame with the same hot keys as ``rows``. When chaining lookups,
            pass the first input so that hot key detection does not recompute earlier joins.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"lookup does not support {how} joins")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return _join_on_keys(rows, broadcast(table), keys, how, match_nulls)

    if how in ("inner", "left_semi") and not match_nulls:
        rows = rows.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    hot_keys, hot_key_count = materialize_counted(
        _find_hot_keys(rows if skew_of is None else skew_of, keys)
    )
    if not hot_key_count:
        return _join_on_keys(rows, table, keys, how, match_nulls)

    hot_keys = broadcast(hot_keys)
    num_salts = col(_SALTS)
    row_salt = when(num_salts.isNull(), 0).otherwise(pmod(_salt_hash(rows), num_salts))
    exploded_salts = explode(sequence(lit(0), coalesce(num_salts - 1, lit(0))))
    salted = (
        _join_on_keys(rows, hot_keys, keys, "left", True)
        .withColumn(_SALT, row_salt)
        .drop(_SALTS)
    )
    replicated = (
        _join_on_keys(table, hot_keys, keys, "left", True)
        .withColumn(_SALT, exploded_salts)
        .drop(_SALTS)
    )
    return _join_on_keys(salted, replicated, [*keys, _SALT], how, match_nulls).drop(
        _SALT
    )


def with_group_aggregates(
    rows: DataFrame, by: str | Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add the named group-level ``aggregates`` to each row, shuffling the rows at most once.

    A group-by and join would shuffle twice, and a window alone would send a hot key to a single
    task. Only non-skewed keys therefore use a window. Hot keys, whose number is bounded, use
    map-side aggregation and a broadcast join. Null keys form their own group.

    The input is scanned several times, so materialize it first. ``DISTINCT`` aggregates are not
    supported.
    """
    keys = [by] if isinstance(by, str) else list(by)
    window_exprs = {
        name: agg.over(Window.partitionBy(*keys)) for name, agg in aggregates.items()
    }
    hot_keys, hot_key_count = materialize_counted(_find_hot_keys(rows, keys))
    if not hot_key_count:
        return rows.withColumns(window_exprs)

    hot_groups = _join_on_keys(
        rows, broadcast(hot_keys), keys, "left_semi", True
    ).groupBy(*keys)
    hot_aggregates = materialize(
        hot_groups.agg(*(agg.alias(name) for name, agg in aggregates.items()))
    )
    non_skewed = _join_on_keys(
        rows, broadcast(hot_keys), keys, "left_anti", True
    ).withColumns(window_exprs)
    return non_skewed.unionByName(
        _join_on_keys(rows, broadcast(hot_aggregates), keys, "inner", True)
    )


def split_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split into (non-skewed rows, hot key rows). The latter is None if there are no hot keys."""
    hot_keys, hot_key_count = materialize_counted(_find_hot_keys(rows, [key]))
    if not hot_key_count:
        return rows, None
    hot_keys = broadcast(hot_keys)
    return _join_on_keys(rows, hot_keys, [key], "left_anti", True), _join_on_keys(
        rows, hot_keys, [key], "left_semi", True
    )


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys with too many rows for one task, and the number of salts each needs."""
    conf = rows.sparkSession.conf
    rows_per_task = int(conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))
    max_salts = 8 * int(conf.get("spark.sql.shuffle.partitions"))
    sample_fraction = min(1.0, _SAMPLE_ROWS_PER_TASK / rows_per_task)
    num_salts = least(
        ceil(count("*") / (sample_fraction * rows_per_task)), lit(max_salts)
    )
    return (
        rows.select(*keys)
        .sample(sample_fraction, seed=0)
        .groupBy(*keys)
        .agg(num_salts.cast("int").alias(_SALTS))
        .filter(col(_SALTS) > 1)
        .orderBy(desc(_SALTS), *keys)
        .limit(_MAX_HOT_KEYS)
    )


def _salt_hash(rows: DataFrame) -> Column:
    """Hash each row with its partition ID, so that even identical rows are spread across salts.

    The hash must be deterministic across task retries. It therefore cannot depend on random
    numbers, row order, or floating-point columns, whose low bits may vary with row order.
    """
    stable_cols = (
        c for c, t in rows.dtypes if t not in ("double", "float") and "map<" not in t
    )
    return F.hash(spark_partition_id(), *stable_cols)


def _join_on_keys(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, match_nulls: bool
) -> DataFrame:
    """Join on keys with the same names, preserving the left side's columns and their order."""
    right_aliases = {key: f"_right_{key}" for key in keys}

    def key_condition(key: str) -> Column:
        left_key = col(key)
        right_key = col(right_aliases[key])
        return left_key.eqNullSafe(right_key) if match_nulls else left_key == right_key

    condition = reduce(and_, map(key_condition, keys))
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
