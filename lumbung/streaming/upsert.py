"""Incremental merges whose cost scales with the batch size rather than the table size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from lumbung.sources.layout import Layout
from lumbung.sources.warehouse import Release

# Pending changes are compacted once they span more than this many paths.
_MAX_PENDING_PIECES = 32


def upsert(
    release: Release,
    table: str,
    changes: DataFrame,
    key: Sequence[str],
    merge_aggs: Mapping[str, Column],
) -> None:
    """Merge ``changes``, one row per key, into a table, creating it if needed.

    ``merge_aggs`` maps each non-key column to the aggregate that merges a stored row with its
    update. The first key column must not be null. Files are sorted by the key, so lead with a
    column whose values fall in a narrow range within each batch.

    The changes are read several times, so they are first materialized as ``<table>_changes``.
    """
    layout = Layout(order=tuple(key))
    observation = Observation()
    leading_key = key[0]
    bounds = (
        F.min(leading_key).cast("string").alias("low"),
        F.max(leading_key).cast("string").alias("high"),
    )
    changes = release.replace(f"{table}_changes", changes.observe(observation, *bounds))

    def find_matching_rows(target: DataFrame) -> DataFrame:
        # Literal bounds allow predicate pushdown, so file statistics skip most of the table.
        key_type = target.schema[leading_key].dataType
        low, high = (
            lit(observation.get[bound]).cast(key_type) for bound in ("low", "high")
        )
        changed_keys = changes.select(struct(*key).alias("_changed"))
        candidates = target.filter(col(leading_key).between(low, high))
        return candidates.join(
            changed_keys, struct(*key) == col("_changed"), "left_semi"
        )

    def merge_changes(target: DataFrame) -> DataFrame:
        aggregates = (aggregate.alias(name) for name, aggregate in merge_aggs.items())
        return (
            target.unionByName(changes)
            .groupBy(*key)
            .agg(*aggregates)
            .select(*target.columns)
        )

    if table in release.tables:
        release.rewrite(table, find_matching_rows, merge_changes, layout)
    else:
        release.replace(table, changes, layout)


@dataclass(frozen=True)
class RunningTotals:
    """Merge-on-read totals for keys so dispersed that even a small batch would touch every file.

    Each batch only appends its deltas to ``<name>_pending``, and readers merge those with the base
    table ``<name>_folded``. Pending rows are compacted into the base table once they reach half its
    row count, so the total rewrite cost stays proportional to the changes. ``combine`` maps each
    non-key column to the SQL aggregate that merges its values.
    """

    name: str
    key: str
    combine: Mapping[str, str]

    def add(self, release: Release, changes: DataFrame) -> None:
        """Append ``changes``, one row per key, and compact if needed."""
        pending_table = f"{self.name}_pending"
        base_table = f"{self.name}_folded"
        row_counts = release.notes.setdefault(
            f"rows {self.name}", {pending_table: 0, base_table: 0}
        )
        row_counts[pending_table] += release.append(pending_table, changes).count()
        if 2 * row_counts[pending_table] >= row_counts[base_table]:
            totals = release.replace(
                base_table, self.read(release), Layout(order=(self.key,))
            )
            row_counts.update({pending_table: 0, base_table: totals.count()})
            release.tables[pending_table] = release.tables[pending_table].at([])
        elif len(release.paths(pending_table)) > _MAX_PENDING_PIECES:
            row_counts[pending_table] = release.replace(
                pending_table, self._merged(release.read(pending_table))
            ).count()

    def read(self, release: Release) -> DataFrame:
        """Return the current totals, one row per key."""
        df = release.read(f"{self.name}_pending")
        if f"{self.name}_folded" in release.tables:
            df = df.union(release.read(f"{self.name}_folded"))
        return self._merged(df)

    def _merged(self, df: DataFrame) -> DataFrame:
        aggregates = (expr(sql).alias(column) for column, sql in self.combine.items())
        return df.groupBy(self.key).agg(*aggregates)
