"""Transaction history, stored as a plain append-only Parquet table partitioned by month."""

import secrets
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, lit

from lumbung.functions.numeric import money_sum
from lumbung.functions.temporal import month_start
from lumbung.operators.maintenance import conform_to_schema
from lumbung.session import run_in_parallel
from lumbung.sources.catalog import analyze_table, database_for
from lumbung.sources.files import Folder
from lumbung.sources.inline import inline_table
from lumbung.sources.layout import PLAIN_LAYOUT, Layout
from lumbung.sources.schemas import RAW_SCHEMAS
from lumbung.sources.scratch import output_folder
from lumbung.sources.warehouse import REJECT_REASON, quarantine_table_name

_TABLE = "riwayat_transaksi"
_SCHEMA = RAW_SCHEMAS["transaksi"]
_LAYOUT = Layout("bulan", ("rekening_id", "tanggal_transaksi", "transaksi_id"))

# Hadoop commits all completed task output under the current attempt id. Using a new id for each
# write prevents leftover output from a killed application from being committed by the retry.
_ATTEMPT_ID = "mapreduce.job.application.attempt.id"


class TransactionHistory:
    """Transactions partitioned by month, with each batch's files sorted by account and timestamp.

    Appends are idempotent: only ids that are not already stored are inserted. A batch can therefore
    be replayed, overlap another batch, or be retried after a failure at any point. Concurrent
    writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = output_folder(spark, root)
        self._path = f"{self.root}/{_TABLE}"
        self._rejects_path = f"{self.root}/{quarantine_table_name(_TABLE)}"
        for path in (self._path, self._rejects_path):
            Folder(spark, path).create()

    def read(self, months: Iterable[date] | None = None) -> DataFrame:
        """Read the full history, or only ``months`` without listing files in other partitions."""
        schema = f"{_SCHEMA}, bulan date"
        reader = self.spark.read.schema(schema).option("basePath", self._path)
        if months is None:
            return reader.parquet(self._path)
        requested = {f"bulan={month.replace(day=1)}" for month in months}
        partitions = requested.intersection(Folder(self.spark, self._path).names())
        if not partitions:
            return inline_table(self.spark, [], schema)
        return reader.parquet(
            *(f"{self._path}/{partition}" for partition in sorted(partitions))
        )

    def rejects(self) -> DataFrame:
        """Read quarantined rows, which have a null timestamp and therefore no month partition."""
        reader = self.spark.read.schema(f"{_SCHEMA}, {REJECT_REASON} string")
        return reader.parquet(self._rejects_path)

    def append(self, batch: DataFrame) -> None:
        """Append a batch's new rows, including late arrivals, and quarantine null timestamps."""
        df = conform_to_schema(batch, _SCHEMA).withColumn(
            "bulan", month_start("tanggal_transaksi")
        )
        # Duplicates share the same month and id, so only scan the batch's months and id range.
        months, min_id, max_id = df.agg(
            collect_set("bulan"), F.min("transaksi_id"), F.max("transaksi_id")
        ).first()

        def append_new_rows(
            incoming: DataFrame, existing: DataFrame, layout: Layout, path: str
        ) -> None:
            existing_in_range = existing.filter(
                col("transaksi_id").between(min_id, max_id)
            )
            writer = layout.writer(
                incoming.distinct().join(existing_in_range, "transaksi_id", "left_anti")
            )
            writer.mode("append").option(_ATTEMPT_ID, secrets.randbits(31)).parquet(
                path
            )

        rejected = df.filter("tanggal_transaksi IS NULL").drop("bulan")
        rejected = rejected.withColumn(REJECT_REASON, lit("no_time"))
        writes = [
            (df.filter("bulan IS NOT NULL"), self.read(months), _LAYOUT, self._path),
            (rejected, self.rejects(), PLAIN_LAYOUT, self._rejects_path),
        ]
        run_in_parallel(self.spark, lambda args: append_new_rows(*args), writes)

    def analyze(self) -> str:
        """Register the table in the catalog, refresh statistics and return its qualified name."""
        name = f"{database_for(self.spark, 'bank', self.root)}.{_TABLE}"
        analyze_table(
            self.spark, name, self._path, self.read().schema, _LAYOUT.order, _LAYOUT
        )
        return name

    def monthly_summary(self) -> DataFrame:
        """Aggregate by month: row count, distinct accounts, total amount and min/max timestamp."""
        by_month = self.read().groupBy("bulan")
        return by_month.agg(
            count("*").alias("entries"),
            count_distinct("rekening_id").alias("accounts"),
            money_sum("jumlah").alias("total_jumlah"),
            F.min("tanggal_transaksi").alias("first_time"),
            F.max("tanggal_transaksi").alias("last_time"),
        )
