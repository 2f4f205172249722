"""Streaming deduplication and upsert of enrolment records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by

from lumbung.campus.enrolments import incomplete_rows
from lumbung.campus.tables import ENROLMENT_KEY
from lumbung.sources.warehouse import Release, quarantine_table_name
from lumbung.streaming.runner import Stream
from lumbung.streaming.upsert import upsert

_TABLE = "enrolments"
_EARLIEST_RECORD_COLUMNS = ("baris_id", "tanggal_ambil", "status")


def _select_columns(rows: DataFrame) -> DataFrame:
    return rows.select(*ENROLMENT_KEY, *_EARLIEST_RECORD_COLUMNS)


def _upsert_batch(release: Release, batch: DataFrame, data_dir: str) -> None:
    release.append(quarantine_table_name(_TABLE), incomplete_rows(batch))
    earliest_aggs = {
        column: min_by(column, "baris_id") for column in _EARLIEST_RECORD_COLUMNS
    }
    changes = (
        batch.dropna(subset=ENROLMENT_KEY)
        .groupBy(*ENROLMENT_KEY)
        .agg(
            *(agg.alias(name) for name, agg in earliest_aggs.items()),
            count("*").alias("attempts")
        )
    )
    merge_aggs = {**earliest_aggs, "attempts": F.sum("attempts")}
    upsert(release, _TABLE, changes, ["kelas_id", "mahasiswa_id"], merge_aggs)


ENROLMENT_MERGE = Stream(_TABLE, "krs", _select_columns, _upsert_batch)


def enrolment_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Keep the row with the lowest id per student and class, and count the pair's ``attempts``.

    That row is kept even if it arrives late. Rows without a student or class are quarantined.
    """
    return ENROLMENT_MERGE.catch_up(spark, data_dir, out_dir, batches)
