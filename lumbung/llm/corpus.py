"""Corpus table readers and shared helpers for row keys and passthrough columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from lumbung.sources.raw import table_path

# Input columns that an operator passes through to its output, before its own columns.
KeepColumns = Sequence[Column | str]
ID_ONLY: KeepColumns = ("doc_id",)

# Below this size per core, an input has too few files to fully utilize the cluster.
_SMALL_INPUT_BYTES_PER_CORE = 4 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table with all its columns.

    ``documents`` has at least ``doc_id``, ``text`` and ``source``; ``pages`` has ``page_id``,
    ``url`` and ``html``; ``benchmark`` has ``item_id`` and ``text``.
    """
    return spark.read.parquet(table_path(data_dir, table))


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return ``text_or_empty`` as UTF-8 bytes."""
    return text_or_empty(column).cast("binary")


def pack_passthrough_columns(keep: KeepColumns) -> Column:
    """Pack passthrough columns into the ``carried`` struct to avoid column name collisions."""
    return struct(*keep).alias("carried")


def row_key() -> Column:
    """Build a row key from the document id and a content hash. Unlike the id alone, the key is
    never null and distinguishes different texts that share an id."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("content")).alias("row")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores. Large inputs are already split, so skip them."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(cores)
        if size_bytes < cores * _SMALL_INPUT_BYTES_PER_CORE
        else df
    )
