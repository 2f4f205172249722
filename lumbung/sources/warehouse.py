"""Atomic publishing of a job's Parquet tables.

Parquet has no multi-table transactions, and a table cannot be overwritten while it is being read.
Every write therefore goes to a new directory, and a job commits by adding one small release
manifest that lists the active paths::

    <root>/<table>/load=<id>/[<partition>=<value>/]part-*.parquet
    <root>/_releases/00000001.json

Readers see all of a release or none of it, and a job that fails midway changes nothing. Files are
never deleted; expiring unreferenced files is left to the storage operator. A warehouse supports
only one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from lumbung.session import run_in_parallel
from lumbung.sources.files import Folder
from lumbung.sources.inline import inline_table
from lumbung.sources.layout import PLAIN_LAYOUT, Layout
from lumbung.sources.scratch import output_folder

# Columns present only in quarantine tables.
REJECT_REASON = "reject_reason"
REJECT_DEPTH = "reject_depth"
_LOAD, _QUARANTINE = "load", "_rejects"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Transform = Callable[[DataFrame], DataFrame]


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table that holds a table's rejected rows."""
    return table + _QUARANTINE


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: data paths relative to ``<root>/<base>``, schema and layout."""

    base: str
    paths: list[str]
    columns: dict[str, str]
    partition: str | None
    order: Sequence[str]

    def at(self, paths: list[str]) -> "StoredTable":
        """Return a copy of this metadata with the given paths."""
        return replace(self, paths=paths)


@dataclass
class Release:
    """A consistent snapshot of tables, with ``notes`` metadata in which jobs track their progress.

    When a DataFrame with a ``reject_reason`` column is written, rows with a non-null reason are
    routed to the quarantine table in the same pass.
    """

    spark: SparkSession
    root: str
    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def read(self, table: str, partitions: Collection | None = None) -> DataFrame:
        """Read a table. The returned DataFrame is unaffected by later releases.

        If ``partitions`` (numbers, dates or None) is given, others are pruned before file listing.
        """
        stored_table = self.tables[table]
        if partitions is not None:
            values = {
                _NULL_PARTITION if value is None else str(value) for value in partitions
            }
            partition_dirs = {f"{stored_table.partition}={value}" for value in values}
            stored_table = stored_table.at(
                [
                    path
                    for path in stored_table.paths
                    if path.split("/")[1] in partition_dirs
                ]
            )
        return self._read(stored_table)

    def read_with_rejects(
        self, table: str, partitions: Collection | None = None
    ) -> DataFrame:
        """Return the union of a table and its quarantine table; loaded rows have a null reason."""
        loaded_df, rejected_df = (
            self.read(name, partitions)
            for name in (table, quarantine_table_name(table))
        )
        return loaded_df.unionByName(rejected_df, allowMissingColumns=True)

    def row_counts(self, tables: Sequence[str]) -> DataFrame:
        """Count the loaded (``jumlah``) and ``rejected`` rows per table (``objek``)."""
        placeholder_rows = [(table, None) for table in tables]
        flag_dfs = [
            inline_table(self.spark, placeholder_rows, "objek string, loaded boolean")
        ]
        flag_dfs += [
            self.read(name).select(lit(table), lit(name == table))
            for table in tables
            for name in (
                table,
                quarantine_table_name(table),
                quarantine_table_name(f"{table}_requests"),
            )
            if name in self.tables
        ]
        loaded_count = count_if("loaded")
        rejected_count = count_if(~col("loaded"))
        union_df = reduce(DataFrame.union, flag_dfs)
        return union_df.groupBy("objek").agg(
            loaded_count.alias("jumlah"), rejected_count.alias("rejected")
        )

    def paths(self, table: str) -> list[str]:
        """List the directories and files that make up a table."""
        stored_table = self.tables[table]
        return [
            f"{self.root}/{stored_table.base}/{path}" for path in stored_table.paths
        ]

    def location(self, table: str) -> str:
        """Return the path of a table written in one load, for tools that need a single directory."""
        stored_table = self.tables[table]
        load_dirs = {path.split("/")[0] for path in stored_table.paths} or {
            f"{_LOAD}=none"
        }
        if len(load_dirs) > 1 or any(
            path.endswith(".parquet") for path in stored_table.paths
        ):
            raise ValueError(f"{table} was written in several pieces; compact it first")
        return f"{self.root}/{stored_table.base}/{load_dirs.pop()}"

    def replace(
        self, table: str, df: DataFrame, layout: Layout = PLAIN_LAYOUT
    ) -> DataFrame:
        """Create or replace a table, and return it as written."""
        self.tables.update(self._write(table, df, layout))
        return self.read(table)

    def replace_all(
        self, tables: Mapping[str, DataFrame], layout: Layout = PLAIN_LAYOUT
    ) -> None:
        """Create or replace several tables in parallel."""
        run_in_parallel(
            self.spark, lambda table: self.replace(table, tables[table], layout), tables
        )

    def append(
        self, table: str, df: DataFrame, layout: Layout = PLAIN_LAYOUT
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the new rows as written."""
        written_tables = self._write(table, df, layout)
        for name, appended in written_tables.items():
            existing = self.tables.get(name, appended.at([]))
            if (appended.columns, appended.partition) != (
                existing.columns,
                existing.partition,
            ):
                raise ValueError(
                    f"the new rows do not have the schema and layout of {name}"
                )
            self.tables[name] = existing.at(existing.paths + appended.paths)
        return self._read(written_tables[table])

    def rewrite(
        self,
        table: str,
        filter_affected: Transform,
        transform: Transform,
        layout: Layout,
    ) -> None:
        """Update or delete rows with copy-on-write, rewriting only the files that contain them.

        ``filter_affected`` selects the rows to update or delete. ``transform`` receives all rows
        in the affected files and returns their replacements.
        """
        self.append(table, transform(self.take_out(table, filter_affected)), layout)

    def take_out(self, table: str, filter_affected: Transform) -> DataFrame:
        """Remove files with affected rows from the table's metadata and return all their rows."""
        stored_table = self.tables[table]
        affected_files = self._files_holding(stored_table, filter_affected)
        affected_dirs, expanded_paths = {
            path.rpartition("/")[0] for path in affected_files
        }, []
        for path in stored_table.paths:
            if path in affected_dirs:
                file_names = Folder(
                    self.spark, f"{self.root}/{stored_table.base}/{path}"
                ).names()
                expanded_paths += [
                    f"{path}/{name}" for name in file_names if name.endswith(".parquet")
                ]
            else:
                expanded_paths.append(path)
        self.tables[table] = stored_table.at(
            [path for path in expanded_paths if path not in affected_files]
        )
        return self._read(stored_table.at(sorted(affected_files)))

    def compact(self, table: str) -> None:
        """Compact the small files left by repeated appends into fewer, well-sized files."""
        stored_table = self.tables[table]
        sort_columns = tuple(stored_table.order) or tuple(stored_table.columns)[:2]
        self.replace(
            table, self.read(table), Layout(stored_table.partition, sort_columns)
        )

    def _read(self, stored_table: StoredTable, *extra_exprs: str) -> DataFrame:
        base_path = f"{self.root}/{stored_table.base}"
        schema = ", ".join(
            f"`{column}` {dtype}" for column, dtype in stored_table.columns.items()
        )
        if not stored_table.paths:
            return inline_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        if stored_table.partition:
            reader = reader.option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{path}" for path in stored_table.paths))
        return df.selectExpr(
            *(f"`{column}`" for column in stored_table.columns), *extra_exprs
        )

    def _files_holding(
        self, stored_table: StoredTable, filter_affected: Transform
    ) -> set[str]:
        if not stored_table.paths:
            return set()
        path_depth = 3 if stored_table.partition else 2
        file_expr = f"substring_index(_metadata.file_path, '/', -{path_depth}) AS _file"
        files_df = (
            filter_affected(self._read(stored_table, file_expr))
            .select("_file")
            .distinct()
        )
        return {unquote(row[0]) for row in files_df.collect()}

    def _write(
        self, table: str, df: DataFrame, layout: Layout
    ) -> dict[str, StoredTable]:
        base = table.removesuffix(_QUARANTINE)
        columns = dict(df.dtypes)
        # The letter prefix stops Spark's partition discovery from inferring a numeric type.
        load_id = f"r{uuid4().hex}"

        def describe_load(load_id: str, columns: dict[str, str]) -> StoredTable:
            load_dir = f"{_LOAD}={load_id}"
            folder = Folder(self.spark, f"{self.root}/{base}/{load_dir}")
            if layout.partition:
                paths = [
                    f"{load_dir}/{entry}" for entry in folder.names() if "=" in entry
                ]
            else:
                paths = [load_dir] if folder.exists() else []
            return StoredTable(base, paths, columns, layout.partition, layout.order)

        if REJECT_REASON not in columns or table != base:
            layout.writer(df).parquet(f"{self.root}/{base}/{_LOAD}={load_id}")
            return {table: describe_load(load_id, columns)}

        load_partition = when(col(REJECT_REASON).isNull(), load_id).otherwise(
            quarantine_table_name(load_id)
        )
        writer = layout.writer(df.withColumn(_LOAD, load_partition), _LOAD)
        writer.mode("append").parquet(f"{self.root}/{base}")
        data_columns = {
            c: dtype
            for c, dtype in columns.items()
            if c not in (REJECT_REASON, REJECT_DEPTH)
        }
        return {
            table: describe_load(load_id, data_columns),
            quarantine_table_name(table): describe_load(
                quarantine_table_name(load_id), columns
            ),
        }


class Warehouse:
    """A directory of tables that are versioned together, one atomic release at a time.

    ``root`` defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = output_folder(spark, root)
        self._releases = Folder(spark, f"{self.root}/_releases")
        self._number = 0

    def current(self) -> Release:
        """Return the latest release, or an empty one if nothing has been published."""
        return self._open(self._latest())

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Yield a draft release and commit its tables and notes if the block exits without error."""
        version = self._latest()
        draft = self._open(version)
        yield draft
        manifest = {"tables": draft.tables, "notes": draft.notes}
        manifest_json = json.dumps(manifest, default=asdict, indent=1)
        self._releases.write_new_text(self._file(version + 1), manifest_json)

    def publish(
        self, tables: Mapping[str, DataFrame], layout: Layout = PLAIN_LAYOUT
    ) -> Release:
        """Create or replace the given tables in one release, and return that release."""
        with self.release() as release:
            release.replace_all(tables, layout)
        return release

    @staticmethod
    def _file(version: int) -> str:
        return f"{version:08d}.json"

    def _latest(self) -> int:
        """Return the latest release version. Once one is cached, only newer versions are checked."""
        if not self._number:
            manifest_names = (
                name for name in self._releases.names() if name.endswith(".json")
            )
            self._number = max(
                (int(name.partition(".")[0]) for name in manifest_names), default=0
            )
        while self._releases.exists(self._file(self._number + 1)):
            self._number += 1
        return self._number

    def _open(self, version: int) -> Release:
        if not version:
            return Release(self.spark, self.root)
        manifest = json.loads(self._releases.read_text(self._file(version)))
        tables = {
            name: StoredTable(**metadata)
            for name, metadata in manifest["tables"].items()
        }
        return Release(self.spark, self.root, tables, manifest["notes"])
