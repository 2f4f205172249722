"""Cascading deletes on stored tables, following their declared foreign keys."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from lumbung.operators.joins import lookup
from lumbung.operators.rules import ForeignKey, foreign_key
from lumbung.plans.key_tables import delete_keys, has_key_tables
from lumbung.plans.schema import Table, in_key_order
from lumbung.session import run_in_parallel
from lumbung.sources.keyed import rewrite_bucketed
from lumbung.sources.scratch import materialize, materialize_counted, temporary_tables
from lumbung.sources.warehouse import Release

# Keys of the rows to delete, by table name. Tables with nothing to delete are omitted.
_KeysToDelete = Mapping[str, DataFrame]


class StillReferencedError(ValueError):
    """Raised when a delete would leave rows that reference deleted rows."""


def delete_cascading(
    release: Release, tables: Sequence[Table], table: str, keys_df: DataFrame
) -> None:
    """Delete the rows of ``table`` whose primary key is in ``keys_df``, and their dependents.

    The delete follows every cascading foreign key in ``tables`` to any depth, including cycles.
    Only key columns are propagated, and only files that contain a deleted row are rewritten.
    Keys that are not stored are ignored, and rows with null or unmatched foreign keys are kept.
    If a remaining row references a deleted one, which can happen with a non-cascading foreign key,
    ``StillReferencedError`` is raised so that the release is never published.

    Bucketing is preserved, and the deleted rows' keys are removed from any key tables.
    """
    root = next((t for t in tables if t.name == table), None)
    if root is None or len(root.key) != 1:
        raise ValueError(
            f"{table} must be a declared table with a primary key of one column"
        )
    cascade_tables = [_drop_restrict_foreign_keys(t) for t in tables]
    referenced_columns = {
        t.name: _referenced_columns(t, tables, t is root) for t in tables
    }

    with temporary_tables(release.spark):
        ids = materialize(keys_df.select(*root.key).distinct())
        root_df = lookup(release.read(table), ids, root.key, "left_semi")
        keys_to_delete = _collect_cascade_keys(
            release, cascade_tables, {table: root_df}, referenced_columns
        )

        def rewrite_table(child: Table) -> None:
            root_keys = [foreign_key(*root.key, table)] if child.name == table else []
            if keys := [
                key
                for key in (*root_keys, *child.foreign_keys)
                if key.parent in keys_to_delete
            ]:
                filter_deleted = partial(
                    _filter_referencing_rows, keys=keys, doomed=keys_to_delete
                )
                filter_remaining = partial(filter_deleted, wanted=False)
                if has_key_tables(release, child):
                    delete_keys(
                        release, child, filter_deleted(release.read(child.name))
                    )
                rewrite_bucketed(
                    release, child.name, filter_deleted, filter_remaining, child.layout
                )

        run_in_parallel(release.spark, rewrite_table, cascade_tables)
        _check_no_new_orphans(release, tables, keys_to_delete)


def _drop_restrict_foreign_keys(table: Table) -> Table:
    restrict_keys = [key for key in table.foreign_keys if not key.cascade]
    return replace(
        table, rules=[rule for rule in table.rules if rule not in restrict_keys]
    )


def _referenced_columns(
    parent: Table, tables: Sequence[Table], is_root: bool
) -> list[str]:
    """Return the columns of ``parent`` that foreign keys reference, plus the root's primary key."""
    columns = [
        key.parent_key
        for t in tables
        for key in t.foreign_keys
        if key.parent == parent.name
    ]
    return list(dict.fromkeys([*columns, *parent.key] if is_root else columns))


def _collect_cascade_keys(
    release: Release,
    tables: Sequence[Table],
    root_rows: Mapping[str, DataFrame],
    referenced_columns: Mapping[str, list[str]],
) -> _KeysToDelete:
    """Traverse the foreign keys, parents first, and materialize the keys to delete per table."""
    keys_to_delete: dict[str, DataFrame] = {}
    for group in in_key_order(
        [table for table in tables if referenced_columns[table.name]]
    ):
        rows_to_delete = {
            name: root_rows[name] for name in group.names if name in root_rows
        }
        for table in group.tables:
            if keys := [
                key for key in table.foreign_keys if key.parent in keys_to_delete
            ]:
                rows_to_delete[table.name] = _filter_referencing_rows(
                    release.read(table.name), keys, keys_to_delete
                )
        if rows_to_delete and group.inner_keys:
            stored = {name: release.read(name) for name in group.names}
            ids = group.dependents(stored, rows_to_delete)
            rows_to_delete = {
                t.name: lookup(stored[t.name], ids[t.name], t.key) for t in group.tables
            }
        for name, rows in rows_to_delete.items():
            keys, row_count = materialize_counted(
                rows.select(*referenced_columns[name])
            )
            if row_count:
                keys_to_delete[name] = keys
    return keys_to_delete


def _filter_referencing_rows(
    rows: DataFrame,
    keys: Sequence[ForeignKey],
    doomed: _KeysToDelete,
    wanted: bool = True,
) -> DataFrame:
    """Return the rows that reference a key in ``doomed`` through any of the foreign ``keys``.

    Each row is returned at most once. With ``wanted=False``, return the other rows instead.
    """
    flagged_df = rows
    flags = [f"_doomed_{index}" for index in range(len(keys))]
    for key, flag in zip(keys, flags):
        deleted_df = (
            doomed[key.parent].select(key.parent_key, lit(True)).toDF(key.column, flag)
        )
        flagged_df = lookup(flagged_df, deleted_df, key.column, "left", skew_of=rows)
    return flagged_df.filter(coalesce(*flags, lit(False)) == wanted).drop(*flags)


def _check_no_new_orphans(
    release: Release, tables: Sequence[Table], doomed: _KeysToDelete
) -> None:
    orphans = [
        _filter_referencing_rows(release.read(table.name), [key], doomed).select(
            lit(f"{table.name}.{key.column}").alias("key")
        )
        for table in tables
        for key in table.foreign_keys
        if key.parent in doomed
    ]
    if orphans and (
        counts := reduce(DataFrame.union, orphans).groupBy("key").count().collect()
    ):
        details = ", ".join(f"{key} ({count} rows)" for key, count in sorted(counts))
        raise StillReferencedError(f"deleted rows are still referred to by {details}")
