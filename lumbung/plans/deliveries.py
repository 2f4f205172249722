"""Append deliveries to stored tables, enforcing all declared key constraints across runs.

A delivery is validated against the warehouse's key tables, so stored rows are never read. Rows
that arrive before their parents or violate a unique constraint are quarantined for a later retry.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, when

from lumbung.operators.joins import lookup
from lumbung.operators.maintenance import conform_to_schema
from lumbung.operators.rules import (
    Check,
    ForeignKey,
    Rule,
    Unique,
    apply_rules,
    require_true,
)
from lumbung.plans.cascade import delete_cascading
from lumbung.plans.clock import LAST_UPDATE, run_time
from lumbung.plans.key_tables import (
    delete_rejects,
    has_key_tables,
    key_table_name,
    select_key_values,
    insert_keys,
    find_existing_keys,
)
from lumbung.plans.schema import REJECTED_PARENT, Table, TableGroup, in_key_order
from lumbung.session import run_in_parallel
from lumbung.sources.inline import inline_table
from lumbung.sources.scratch import materialize, temporary_tables
from lumbung.sources.warehouse import (
    REJECT_REASON,
    Release,
    Warehouse,
    quarantine_table_name,
)

RUN = "run"

# The source recorded for a retry run, which ingests no new data.
_RETRY_SOURCE = "the quarantine"

_FramesByTable = Mapping[str, DataFrame]


def validate_and_append(
    warehouse: Warehouse,
    tables: Sequence[Table],
    delivery: _FramesByTable,
    run: int,
    defaults: Mapping[str, object] | None = None,
    source: str = "",
) -> Release:
    """Validate a delivery and append it to the declared ``tables`` as one run, in one release.

    Identical rows are deduplicated, and rows whose primary key is already stored are skipped. The
    rest are validated as in a full load and also against the stored keys, parents before children.
    For self-referencing or mutually referencing tables, a foreign key may match a stored row or a
    delivered one, and rejections propagate through the delivered rows to any depth.

    Delivered tables that are not declared are only used as foreign key parents. Stored and
    quarantined rows carry their ``run`` and its ``last_update``, the time the run first started.

    Repeating a committed run is a no-op. ``source`` identifies the delivery, so that a run number
    cannot accidentally be reused for a different one.
    """
    if not _is_run_committed(warehouse, run, source):
        with _open_run_release(warehouse, run, source) as (release, audit_columns):
            _append_table_groups(release, tables, delivery, audit_columns, defaults)
    return warehouse.current()


def retry_rejects(
    warehouse: Warehouse,
    tables: Sequence[Table],
    run: int,
    parents: _FramesByTable | None = None,
) -> Release:
    """Revalidate, as one numbered run, the rows that were rejected because of other rows.

    A row is stored if its parents have since arrived, or if the row holding its unique value has
    been deleted. All candidates are validated together, so a reference cycle that spans deliveries
    is stored too, and among rows that share a unique value only the lowest key is eligible.
    Only the latest version of each key is retried. The quarantine is left unchanged, since it
    records what was rejected on delivery.

    ``parents`` supplies the referenced tables that are not stored in the warehouse.
    """
    current_release = warehouse.current()
    if not (
        delivered_tables := [
            table for table in tables if has_key_tables(current_release, table)
        ]
    ):
        raise ValueError(
            f"{warehouse.root} has taken no delivery that could be retried"
        )
    if not _is_run_committed(warehouse, run, _RETRY_SOURCE):
        with _open_run_release(warehouse, run, _RETRY_SOURCE) as (
            release,
            audit_columns,
        ):
            candidates = {
                table.name: _get_retry_candidates(release, table)
                for table in delivered_tables
            }
            _append_table_groups(
                release,
                tables,
                {**(parents or {}), **candidates},
                audit_columns,
                rejects=False,
            )
    return warehouse.current()


def erase_rows(
    warehouse: Warehouse, tables: Sequence[Table], table: Table, keys_df: DataFrame
) -> Release:
    """Delete the stored and quarantined rows whose primary key is in ``keys_df``, in one release.

    Deletes of stored rows cascade to their dependents; see ``delete_cascading``. Later deliveries
    may reuse the unique values of all deleted rows, but can no longer reference those rows.
    """
    with warehouse.release() as release, temporary_tables(warehouse.spark):
        if not has_key_tables(release, table):
            raise ValueError(f"{warehouse.root} has taken no delivery of {table.name}")
        ids = materialize(keys_df.select(*table.key).distinct())
        delete_cascading(
            release, [t for t in tables if t.name in release.tables], table.name, ids
        )
        delete_rejects(release, table, ids)
    return release


def delivery_outcomes(release: Release, tables: Sequence[Table]) -> DataFrame:
    """Return the outcome of every delivered row, for tables with a single bigint primary key.

    The columns are the table name (``objek``), ``row_id``, ``stored_run`` (null if not stored) and
    ``first_reject``, the earliest rejection reason, even if a later run stored the row.
    """
    reason, run = col(REJECT_REASON), col(RUN)
    outcome_dfs = (
        release.read_with_rejects(table.name).select(
            lit(table.name), *table.key, run, reason
        )
        for table in tables
        if table.name in release.tables
    )
    schema = f"objek string, row_id bigint, {RUN} int, {REJECT_REASON} string"
    return (
        reduce(DataFrame.union, outcome_dfs, inline_table(release.spark, [], schema))
        .groupBy("objek", "row_id")
        .agg(
            F.min(when(reason.isNull(), run)).alias("stored_run"),
            min_by(reason, when(reason.isNotNull(), run)).alias("first_reject"),
        )
    )


def _is_run_committed(warehouse: Warehouse, run: int, source: str) -> bool:
    committed_source = warehouse.current().notes.get(f"run {run}")
    if committed_source not in (None, source):
        raise ValueError(
            f"run {run} has stored another delivery; give this one a new number"
        )
    return committed_source is not None


@contextmanager
def _open_run_release(
    warehouse: Warehouse, run: int, source: str
) -> Iterator[tuple[Release, dict[str, Column]]]:
    """Open a release for a run and yield it with the audit columns to add to the run's rows."""
    run_key = f"run {run}"
    started_at = lit(run_time(warehouse, run_key)).cast("timestamp_ntz")
    with warehouse.release() as release:
        yield release, {RUN: lit(run), LAST_UPDATE: started_at}
        release.notes[run_key] = source


def _get_retry_candidates(release: Release, table: Table) -> DataFrame:
    """Return the latest version of each rejected key, if its reject reason is retryable."""
    rejects = release.read(quarantine_table_name(table.name))
    retryable_reasons = [
        REJECTED_PARENT,
        *(r.name for r in table.rules if not isinstance(r, Check)),
    ]
    latest = rejects.groupBy(*table.key).agg(F.max(RUN).alias(RUN))
    return rejects.filter(col(REJECT_REASON).isin(retryable_reasons)).join(
        latest, latest.columns, "semi"
    )


def _append_table_groups(
    release: Release,
    tables: Sequence[Table],
    delivery: _FramesByTable,
    audit_columns: Mapping[str, Column],
    defaults: Mapping[str, object] | None = None,
    rejects: bool = True,
) -> None:
    """Validate and append the delivered tables in dependency order, each cyclic group together.

    ``rejects`` controls whether invalid rows are written to the quarantine.
    """
    spark = release.spark
    external_parents = {
        name: delivery[name]
        for name in set(delivery) - {table.name for table in tables}
    }

    def conform_and_deduplicate(table: Table) -> DataFrame:
        return materialize(
            conform_to_schema(delivery[table.name], table.schema, defaults).distinct()
        )

    def append_group(group: TableGroup, is_circular: bool) -> None:
        group_dfs = dict(
            zip(
                group.names,
                run_in_parallel(spark, conform_and_deduplicate, group.tables),
            )
        )
        results = run_in_parallel(
            spark,
            lambda t: _validate_new_rows(release, t, group_dfs, external_parents),
            group.tables,
        )
        validated_dfs = dict(zip(group.names, results))
        validated_dfs = (
            group.spread_rejects(validated_dfs) if is_circular else validated_dfs
        )

        def append_table(table: Table) -> None:
            new_df = validated_dfs[table.name].filter(
                col(REJECT_REASON).isNull() | lit(rejects)
            )
            inserted_df = release.append(
                table.name, new_df.withColumns(audit_columns), table.layout
            )
            insert_keys(release, table, inserted_df)

        run_in_parallel(spark, append_table, group.tables)

    for declared_group in in_key_order(tables):
        if delivered_tables := [
            table for table in declared_group.tables if table.name in delivery
        ]:
            with temporary_tables(spark):
                append_group(
                    TableGroup(delivered_tables),
                    is_circular=bool(declared_group.inner_keys),
                )


def _validate_new_rows(
    release: Release,
    table: Table,
    group_dfs: _FramesByTable,
    external_parents: _FramesByTable,
) -> DataFrame:
    """Validate a table's delivered rows from ``group_dfs`` and return those not yet stored.

    Each row is flagged with whether its keys exist, which turns key lookups into row-level checks.
    """
    df = group_dfs[table.name]
    key_lookups = {"_is_stored": (key_table_name(table.name, table.key), table.key)}
    delivered_keys: dict[str, DataFrame] = {}
    rules: list[Rule] = []
    for index, rule in enumerate(table.rules):
        flag = f"_known_{index}"
        if isinstance(rule, Unique):
            key_lookups[flag] = key_table_name(table.name, rule.columns), rule.columns
            rules += [Check(rule.name, f"{flag} IS NULL"), rule]
        elif isinstance(rule, ForeignKey) and rule.parent not in external_parents:
            key_lookups[flag] = (
                key_table_name(rule.parent, [rule.parent_key]),
                rule.columns,
            )
            rules.append(require_true(rule.name, f"{rule.column} IS NULL OR {flag}"))
            if rule.parent in group_dfs:
                delivered_keys[flag] = select_key_values(
                    group_dfs[rule.parent], [rule.parent_key]
                )
        else:
            rules.append(rule)

    def find_matching_keys(flag: str) -> DataFrame:
        key_table, columns = key_lookups[flag]
        keys_df = select_key_values(df, columns)
        existing_df = (
            find_existing_keys(release, key_table, keys_df)
            if key_table in release.tables
            else keys_df.limit(0)
        )
        if flag in delivered_keys:
            existing_df = existing_df.union(delivered_keys[flag]).distinct()
        key_expr = "key" if len(columns) == 1 else "key.*"
        return materialize(existing_df).select(key_expr, lit(True)).toDF(*columns, flag)

    lookup_flags = [
        name
        for name, (key_table, _) in key_lookups.items()
        if key_table in release.tables or name in delivered_keys
    ]
    flagged_df = df.selectExpr(
        "*",
        *(
            f"boolean(NULL) AS {name}"
            for name in key_lookups
            if name not in lookup_flags
        ),
    )
    for matches_df in run_in_parallel(release.spark, find_matching_keys, lookup_flags):
        flagged_df = lookup(
            flagged_df, matches_df, matches_df.columns[:-1], "left", skew_of=df
        )
    validated_df = apply_rules(
        materialize(flagged_df) if lookup_flags else flagged_df,
        table.key,
        rules,
        external_parents.__getitem__,
    )
    return validated_df.filter("_is_stored IS NULL").drop(*key_lookups)
