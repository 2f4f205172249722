"""Key indexes that let later runs check a table's keys without reading its rows.

A table that receives deliveries has a narrow *key table* for its primary key and for each unique
key, bucketed by the key's hash. Incoming values are matched against those buckets, so the stored
keys are never shuffled.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from lumbung.operators.joins import fits_broadcast, lookup
from lumbung.plans.schema import Table
from lumbung.session import run_in_parallel
from lumbung.sources.keyed import (
    BucketedLayout,
    append_bucketed,
    estimate_bucket_count,
    read_bucketed,
    rewrite_bucketed,
)
from lumbung.sources.layout import PLAIN_LAYOUT, Layout
from lumbung.sources.scratch import materialize
from lumbung.sources.warehouse import Release, quarantine_table_name


def key_table_name(table: str, columns: Sequence[str]) -> str:
    """Return the name of the key table for the given key columns."""
    return f"{table}_keys_{'_'.join(columns)}"


def has_key_tables(release: Release, table: Table) -> bool:
    """Return whether a table has key tables, meaning it has received a delivery."""
    return key_table_name(table.name, table.key) in release.tables


def select_key_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select a key as a single ``key`` column, dropping keys with nulls since they never match."""
    key = col(columns[0]) if len(columns) == 1 else struct(*columns)
    return df.dropna(subset=list(columns)).select(key.alias("key"))


def find_existing_keys(release: Release, table: str, keys_df: DataFrame) -> DataFrame:
    """Return the values in ``keys_df``, a single ``key`` column, that exist in a key table.

    The input values are the build side of a hash join, and the stored keys are streamed bucket by
    bucket. For integer keys, such as increasing ids, files outside the input range are skipped.
    """
    stored_df = read_bucketed(release, table)
    lookup_df = keys_df.distinct()
    if dict(keys_df.dtypes)["key"] in ("int", "bigint"):
        bounds = Observation()
        lookup_df = materialize(lookup_df.observe(bounds, F.min("key"), F.max("key")))
        stored_df = stored_df.filter(
            col("key").between(bounds.get["min(key)"], bounds.get["max(key)"])
        )
    else:
        lookup_df = materialize(lookup_df)
    strategy = "broadcast" if fits_broadcast(lookup_df) else "shuffle_hash"
    return stored_df.join(lookup_df.hint(strategy), "key", "left_semi")


def insert_keys(release: Release, table: Table, inserted_df: DataFrame) -> None:
    """Append the keys of newly inserted rows to the table's key tables."""
    layout = BucketedLayout("key", estimate_bucket_count(inserted_df))

    def append_key_values(columns: Sequence[str]) -> None:
        append_bucketed(
            release,
            key_table_name(table.name, columns),
            select_key_values(inserted_df, columns),
            layout,
        )

    run_in_parallel(release.spark, append_key_values, table.unique_keys)


def delete_keys(release: Release, table: Table, deleted_df: DataFrame) -> None:
    """Remove deleted rows' keys so they can be reused, and drop the rows' quarantined versions."""
    key_columns = dict.fromkeys(column for key in table.unique_keys for column in key)
    deleted_df = materialize(deleted_df.select(*key_columns))

    def delete_key_values(columns: Sequence[str]) -> None:
        _delete_by_keys(
            release,
            key_table_name(table.name, columns),
            select_key_values(deleted_df, columns),
        )

    run_in_parallel(release.spark, delete_key_values, table.unique_keys)
    delete_rejects(release, table, deleted_df)


def delete_rejects(release: Release, table: Table, df: DataFrame) -> None:
    """Delete all quarantined versions of the given rows, so that a retry cannot restore them."""
    _delete_by_keys(
        release, quarantine_table_name(table.name), df.select(*table.key), table.layout
    )


def _delete_by_keys(
    release: Release, table: str, keys: DataFrame, layout: Layout = PLAIN_LAYOUT
) -> None:
    filter_by_keys = partial(lookup, table=keys, on=keys.columns, how="left_semi")
    rewrite_bucketed(
        release, table, filter_by_keys, partial(filter_by_keys, how="left_anti"), layout
    )
