"""Readers for a data directory with one ``<table>.parquet`` file or subdirectory per table."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from lumbung.functions.temporal import Period
from lumbung.sources.files import Folder
from lumbung.sources.schemas import (
    DETAIL_TABLES,
    EVENT_TIME_COLUMNS,
    RAW_SCHEMAS,
    DEDUP_ID_COLUMNS,
)

MONTH = "bulan"


@dataclass(frozen=True)
class Views:
    """Deduplicated DataFrames used in place of the tables in a data directory.

    A DataFrame whose files are partitioned by event month also includes that partition column.
    ``version`` changes whenever the data changes.
    """

    tables: Mapping[str, DataFrame]
    version: str


# A report's input: either the path of a data directory or views that replace it.
DataSource = str | Views


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a raw table."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: DataSource, table: str, during: Period | None = None
) -> DataFrame:
    """Read a table with its declared schema, keeping duplicates, optionally filtered to a period.

    Detail tables have no event time. For them, ``during`` only prunes month partitions, if any;
    the remaining rows are filtered by the join to their fact table.
    """
    if isinstance(data_dir, Views):
        df = data_dir.tables[table]
    else:
        df = spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(data_dir, table))
    if during is not None and table not in DETAIL_TABLES:
        df = df.filter(during.holds(EVENT_TIME_COLUMNS[table]))
    if isinstance(data_dir, Views) and MONTH in df.columns:
        return (df if during is None else df.filter(during.meets(MONTH))).drop(MONTH)
    return df


def read_deduplicated(
    spark: SparkSession,
    data_dir: DataSource,
    table: str,
    *columns: Column | str,
    where: Column | None = None,
    during: Period | None = None,
) -> DataFrame:
    """Read a table's id and ``columns`` (default: all), dropping redelivered duplicates.

    Rows that share an id are identical, so filtering and projecting first is safe. Only the
    selected columns are shuffled, and partial aggregation collapses duplicates before the shuffle.
    """
    df = read_table(spark, data_dir, table, during)
    if where is not None:
        df = df.filter(where)
    if columns:
        df = df.select(DEDUP_ID_COLUMNS[table], *columns)
    return df if isinstance(data_dir, Views) else df.distinct()


def list_available_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """List the declared tables that exist in a data directory."""
    entry_names = set(Folder(spark, data_dir).names())
    return [table for table in RAW_SCHEMAS if f"{table}.parquet" in entry_names]


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each table in the data directory as a temporary view of the same name."""
    for table in list_available_tables(spark, data_dir):
        read_table(spark, data_dir, table).createOrReplaceTempView(table)


def fingerprint_tables(
    spark: SparkSession, data_dir: DataSource, tables: tuple[str, ...]
) -> str:
    """Hash the paths, sizes and modification times of the tables' files without opening them."""
    if isinstance(data_dir, Views):
        return data_dir.version
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = files.load([table_path(data_dir, table) for table in tables])
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.agg(F.hex(digest)).first()[0] or "no files"
