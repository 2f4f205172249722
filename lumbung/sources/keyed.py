"""Bucketed warehouse tables for key-based access, in place of database indexes.

Rows are hash-bucketed on one column. Tables with the same bucket count join on that column without
a shuffle, and an equality filter on it scans a single bucket. Parquet Bloom filters cover
additional columns: an equality filter skips the row groups that do not contain the value.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, split_part, substring_index
from pyspark.sql.types import StructType

from lumbung.sources.buckets import MAX_BUCKETS, Buckets
from lumbung.sources.layout import Layout
from lumbung.sources.warehouse import Release, StoredTable, Transform

_BUCKETED_LOAD = "load=b"
_FEWEST_BUCKETS, _BUCKET_BYTES = 8, 256 << 20


@dataclass(frozen=True)
class BucketedLayout(Buckets):
    """A bucketed layout with Bloom filters on the ``indexed`` columns.

    Point lookups read whole row groups, so the row group size is below the Parquet default.
    """

    indexed: Sequence[str] = ()
    row_group_bytes: int = 16 << 20

    def arrange(self, df: DataFrame) -> DataFrame:
        """Range-partition by bucket to limit the file count. A skewed bucket spans many tasks."""
        return df.repartitionByRange(self.number(), self.key, *self.order)

    def parquet_options(self) -> dict[str, str]:
        """Return the Parquet writer options."""
        return {
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.bloom.filter.adaptive.enabled": "true",
            **{
                f"parquet.bloom.filter.enabled#{column}": "true"
                for column in self.indexed
            },
        }


def estimate_bucket_count(df: DataFrame) -> int:
    """Choose a power-of-two bucket count based on the optimizer's size estimate."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    exponent = min(
        (size_bytes // _BUCKET_BYTES).bit_length(), MAX_BUCKETS.bit_length() - 1
    )
    return max(1 << exponent, _FEWEST_BUCKETS)


def get_bucketed_layout(release: Release, table: str) -> BucketedLayout | None:
    """Return the layout a table was written with, or None if it is not currently bucketed."""
    layout_metadata = release.notes.get(f"layout {table}")
    if layout_metadata and all(
        path.startswith(_BUCKETED_LOAD) for path in release.tables[table].paths
    ):
        return BucketedLayout(**layout_metadata)
    return None


def replace_bucketed(
    release: Release, table: str, df: DataFrame, layout: BucketedLayout
) -> None:
    """Create or replace a bucketed table. ``df`` must already be partitioned by bucket."""
    load_dir = f"{_BUCKETED_LOAD}{uuid4().hex}"
    layout.write(df, f"{release.root}/{table}/{load_dir}", layout.parquet_options())
    sort_columns = [layout.key, *layout.order]
    release.tables[table] = StoredTable(
        table, [load_dir], dict(df.dtypes), None, sort_columns
    )
    release.notes[f"layout {table}"] = asdict(layout)


def append_bucketed(
    release: Release, table: str, df: DataFrame, default_layout: BucketedLayout
) -> None:
    """Append to a bucketed table using its existing layout, or ``default_layout`` if it is new."""
    existing = release.tables.get(table)
    layout = get_bucketed_layout(release, table) or default_layout
    if existing and existing.columns != dict(df.dtypes):
        raise ValueError(f"the new rows do not have the schema of {table}")
    replace_bucketed(release, table, layout.arrange(df), layout)
    if existing:
        release.tables[table] = existing.at(
            existing.paths + release.tables[table].paths
        )


def rewrite_bucketed(
    release: Release,
    table: str,
    filter_affected: Transform,
    transform: Transform,
    fallback_layout: Layout,
) -> None:
    """Rewrite files like ``Release.rewrite``, preserving the table's buckets and Bloom filters.

    An unbucketed table is written with ``fallback_layout``.
    """
    if layout := get_bucketed_layout(release, table):
        append_bucketed(
            release, table, transform(release.take_out(table, filter_affected)), layout
        )
    else:
        release.rewrite(table, filter_affected, transform, fallback_layout)


def compact_bucketed(
    release: Release, table: str, num_buckets: int | None = None
) -> None:
    """Compact a bucketed table into a single load, optionally rebucketing to ``num_buckets``."""
    layout = get_bucketed_layout(release, table)
    layout = replace(layout, count=num_buckets or layout.count)
    replace_bucketed(release, table, layout.arrange(release.read(table)), layout)


def read_bucketed(release: Release, table: str) -> DataFrame:
    """Read a table, exposing its bucketing to Spark if it is bucketed."""
    layout = get_bucketed_layout(release, table)
    stored_table = release.tables[table]
    if layout is None:
        return release.read(table)
    schema = StructType.fromDDL(
        ", ".join(f"`{c}` {dtype}" for c, dtype in stored_table.columns.items())
    )
    if len(stored_table.paths) == 1 and "/" not in stored_table.paths[0]:
        return layout.read(release.spark, release.location(table), schema)
    # Bucketed reads need a single directory. Files from aborted or superseded loads are pruned.
    load_dir = split_part(col("_metadata.file_path"), lit("/"), lit(-2))
    relative_path = substring_index("_metadata.file_path", "/", -2)
    df = layout.read(release.spark, f"{release.root}/{stored_table.base}", schema)
    return df.filter(
        load_dir.isin(stored_table.paths) | relative_path.isin(stored_table.paths)
    )
