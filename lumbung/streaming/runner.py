"""Run a file stream into a warehouse, applying each micro-batch exactly once."""

import logging
import math
from collections.abc import Callable, Sized
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lumbung.sources.files import Folder
from lumbung.sources.layout import Layout
from lumbung.sources.raw import fingerprint_tables, read_table, table_path
from lumbung.sources.schemas import RAW_SCHEMAS
from lumbung.sources.scratch import temporary_tables
from lumbung.sources.warehouse import Release, Warehouse

_log = logging.getLogger(__name__)

MAX_FILES_PER_BATCH = 10_000


def daily_partition_layout(spark: SparkSession, days: Sized, *order: str) -> Layout:
    """Return a layout that partitions a batch by ``day``.

    A backlog can span many days with little data, so its partitions are spread across all cores.
    """
    cores = spark.sparkContext.defaultParallelism
    return Layout("day", order, tasks=cores if len(days) > cores else 0)


@dataclass(frozen=True)
class Stream:
    """A streaming job that maintains the result ``table`` from the raw table ``source``.

    ``prepare`` filters and projects the stream. ``apply`` receives an uncommitted release, one
    micro-batch and the data directory with the static tables. The batch id is committed in the same
    release as its changes, so a batch replayed after a restart is detected and skipped. ``view``
    derives the result from a release when it is not stored directly as ``table``.
    """

    table: str
    source: str
    prepare: Callable[[DataFrame], DataFrame]
    apply: Callable[[Release, DataFrame, str], None]
    view: Callable[[Release], DataFrame] | None = None

    def has_run(self, release: Release) -> bool:
        """Return whether any batch has been applied."""
        return f"stream {self.table}" in release.notes

    def read(self, release: Release) -> DataFrame:
        """Read the result as of a release."""
        return self.view(release) if self.view else release.read(self.table)

    def start(
        self,
        warehouse: Warehouse,
        data_dir: str,
        input_dir: str | None = None,
        *,
        batches: int | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start streaming the Parquet files in ``input_dir``, by default the source table's.

        With a trigger interval ``every``, such as ``"1 minute"``, the query runs until stopped.
        Otherwise it processes the available files in roughly ``batches`` micro-batches and
        terminates. In both modes it resumes from its checkpoint.
        """
        spark = warehouse.spark
        progress_key = f"stream {self.table}"
        schema = RAW_SCHEMAS[self.source]
        files_per_batch = MAX_FILES_PER_BATCH
        input_dir = input_dir or self._source_folder(warehouse, data_dir, batches or 1)
        if batches:
            num_files = len(spark.read.schema(schema).parquet(input_dir).inputFiles())
            files_per_batch = min(files_per_batch, math.ceil(num_files / batches) or 1)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            last_commit = warehouse.current().notes.get(
                progress_key, {"query": query_id, "batch": -1}
            )
            if last_commit["query"] != query_id:
                raise RuntimeError(
                    f"{self.table} was filled from another stream checkpoint"
                )
            if batch_id <= last_commit["batch"]:
                _log.info("%s: batch %d is published already", self.table, batch_id)
                return
            _log.info("%s: applying batch %d", self.table, batch_id)
            with temporary_tables(spark), warehouse.release() as release:
                self.apply(release, batch, data_dir)
                release.notes[progress_key] = {"query": query_id, "batch": batch_id}

        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return (
            self.prepare(reader.parquet(input_dir))
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{warehouse.root}/_streams/{self.table}")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def catch_up(
        self, spark: SparkSession, data_dir: str, out_dir: str | None, batches: int
    ) -> DataFrame:
        """Process the source table in roughly ``batches`` micro-batches and return the result."""
        warehouse = Warehouse(spark, out_dir)
        self.start(warehouse, data_dir, batches=batches).awaitTermination()
        # A source with no files triggers no batch, but should still produce an empty table.
        if not self.has_run(warehouse.current()):
            empty_df = read_table(spark, data_dir, self.source).limit(0)
            with warehouse.release() as release:
                self.apply(release, self.prepare(empty_df), data_dir)
        return self.read(warehouse.current())

    def _source_folder(
        self, warehouse: Warehouse, data_dir: str, num_files: int
    ) -> str:
        """Return a directory containing the source table, as a file stream requires.

        A single-file table is split into ``num_files`` files once, so restarts see the same input.
        """
        spark = warehouse.spark
        staging_table = f"{self.source}_inbox"
        release = warehouse.current()
        path = table_path(data_dir, self.source)
        if not Folder(spark, path).is_file():
            return path
        fingerprint = fingerprint_tables(spark, data_dir, (self.source,))
        if staging_table not in release.tables:
            source_df = read_table(spark, data_dir, self.source)
            layout = Layout(rows_per_file=math.ceil(source_df.count() / num_files))
            with warehouse.release() as release:
                release.replace(staging_table, source_df, layout)
                release.notes[staging_table] = fingerprint
        if release.notes[staging_table] != fingerprint:
            raise ValueError(
                f"{self.source} has changed; a table that grows must be a folder"
            )
        return release.location(staging_table)
