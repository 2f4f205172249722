"""Readers for the library tables, and aggregations shared by most reports.

Loans are pre-aggregated to one row per copy before being joined to the copies. The join is then
one-to-one, so popular books cannot cause data skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lumbung.functions.temporal import Period
from lumbung.operators.joins import lookup
from lumbung.sources.raw import DataSource, read_deduplicated, read_table
from lumbung.sources.scratch import materialize


def read_loans(
    spark: SparkSession,
    data_dir: DataSource,
    *columns: Column | str,
    where: Column | None = None,
    during: Period | None = None,
) -> DataFrame:
    """Read deduplicated loans, selecting the loan id and ``columns``."""
    return read_deduplicated(
        spark, data_dir, "peminjaman", *columns, where=where, during=during
    )


def read_copies(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Read the book copies."""
    return read_table(spark, data_dir, "eksemplar")


def read_members(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Read the members."""
    return read_table(spark, data_dir, "anggota")


def count_loans_per_copy(loans: DataFrame, *extra_group_cols: Column) -> DataFrame:
    """Count loans per copy and any extra grouping columns."""
    return loans.groupBy("eksemplar_id", *extra_group_cols).agg(
        count("*").alias("loans")
    )


def aggregate_by_book(
    copies: DataFrame, copy_metrics: DataFrame, **measures: Column
) -> DataFrame:
    """Roll up per-copy metrics to book level, including books whose copies have no metrics."""
    agg_exprs = (measure.alias(name) for name, measure in measures.items())
    return (
        copies.join(copy_metrics, "eksemplar_id", "left")
        .groupBy("buku_id")
        .agg(*agg_exprs)
    )


def min_title() -> Column:
    """Return an aggregate expression for the minimum title across a book's copies."""
    return F.min("judul").alias("title")


def with_titles(books: DataFrame, copies: DataFrame) -> DataFrame:
    """Add ``title`` after the book id column, shuffling only the titles of the given books."""
    columns = books.columns
    title_index = books.columns.index("buku_id") + 1
    titled = lookup(copies.select("buku_id", "judul"), materialize(books), "buku_id")
    titled = titled.groupBy(*columns).agg(min_title())
    return titled.select(*columns[:title_index], "title", *columns[title_index:])
