"""Maintain the loan and fine tables: append batches and purge loans by branch and month."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, count_if, lit

from lumbung.functions.temporal import month_start
from lumbung.library.tables import read_copies, read_loans
from lumbung.operators.joins import lookup
from lumbung.operators.maintenance import conform_to_schema, delete_matching
from lumbung.operators.rules import (
    filter_accepted,
    apply_checks,
    filter_rejected,
    require_true,
)
from lumbung.session import run_in_parallel
from lumbung.sources.inline import is_in_literals, inline_table
from lumbung.sources.layout import Layout
from lumbung.sources.schemas import RAW_SCHEMAS
from lumbung.sources.scratch import materialize
from lumbung.sources.warehouse import Release, Warehouse, quarantine_table_name

LOANS, FINES = "peminjaman", "pembayaran_denda"
# Fines are partitioned by loan month, so a purge rewrites the same few partitions of both tables.
_LOAN_MONTH_LAYOUT = Layout("bulan", ("peminjaman_id",))

# Pairs of (branch id, any date in the target month).
BranchMonths = Sequence[tuple[int, date]]
DEFAULT_BRANCH_MONTHS = ((8, date(2024, 9, 1)), (7, date(2024, 6, 1)))


def _with_month(loans: DataFrame) -> DataFrame:
    return loans.withColumn("bulan", month_start("tanggal_pinjam"))


def _split(loans: DataFrame) -> dict[str, DataFrame]:
    """Split pre-sorted loans into the loan and fine tables, which need no further sorting."""
    fines = loans.filter(col("denda").isNotNull())
    return {
        LOANS: loans.drop("denda"),
        FINES: fines.select(
            "peminjaman_id", "eksemplar_id", "anggota_id", "denda.*", "bulan"
        ),
    }


def store_loans(warehouse: Warehouse, loans: DataFrame) -> Release:
    """Publish raw loans as a loan table and a fine table."""
    loans = materialize(_LOAN_MONTH_LAYOUT.arrange(_with_month(loans)))
    return warehouse.publish(_split(loans), Layout("bulan"))


def append_loans(warehouse: Warehouse, batch: DataFrame) -> Release:
    """Append a batch's new loans and their fines in a single release.

    Loans with a null loan timestamp are quarantined, once each. Duplicates of a loan share its
    month and id, so deduplication only scans the batch's month partitions and id range.
    """
    loans = _with_month(conform_to_schema(batch, RAW_SCHEMAS["peminjaman"]))
    months, min_id, max_id = loans.agg(
        collect_set("bulan").cast("array<string>"),
        F.min("peminjaman_id"),
        F.max("peminjaman_id"),
    ).first()
    with warehouse.release() as release:
        new_loans = loans.dropDuplicates(["peminjaman_id"])
        for table, partitions in (
            (LOANS, months),
            (quarantine_table_name(LOANS), None),
        ):
            if table in release.tables:
                existing_ids = release.read(table, partitions).select("peminjaman_id")
                existing_ids = existing_ids.filter(
                    col("peminjaman_id").between(min_id, max_id)
                )
                new_loans = new_loans.join(existing_ids, "peminjaman_id", "left_anti")
        new_loans = apply_checks(
            new_loans, [require_true("no_time", "tanggal_pinjam IS NOT NULL")]
        )
        new_loans = materialize(_LOAN_MONTH_LAYOUT.arrange(new_loans))
        writes = [
            (*table, Layout("bulan"))
            for table in _split(filter_accepted(new_loans)).items()
        ]
        writes.append(
            (quarantine_table_name(LOANS), filter_rejected(new_loans).drop("bulan"))
        )
        run_in_parallel(
            warehouse.spark, lambda write_args: release.append(*write_args), writes
        )
    return release


def purge(
    warehouse: Warehouse, copies: DataFrame, branch_months: BranchMonths
) -> Release:
    """Delete loans and their fines for the given (copy branch, loan month) pairs.

    Both tables are updated atomically in one release, so readers never see an orphaned fine.
    """
    targets = sorted({(branch, day.replace(day=1)) for branch, day in branch_months})
    targets_df = inline_table(warehouse.spark, targets, "cabang_id bigint, bulan date")
    copy_months = copies.join(broadcast(targets_df), "cabang_id").select(
        "eksemplar_id", "bulan"
    )

    def filter_target_months(df: DataFrame) -> DataFrame:
        return df.filter(is_in_literals("bulan", [month for _, month in targets]))

    with warehouse.release() as release:
        loans = filter_target_months(release.read(LOANS)).select(
            "peminjaman_id", *copy_months.columns
        )
        loans_to_delete = materialize(
            lookup(loans, copy_months, copy_months.columns, "left_semi")
        )
        delete_rows = partial(
            delete_matching, doomed=loans_to_delete, key=["peminjaman_id"]
        )
        run_in_parallel(
            warehouse.spark,
            lambda table: release.rewrite(
                table, filter_target_months, delete_rows, _LOAN_MONTH_LAYOUT
            ),
            (LOANS, FINES),
        )
    return release


def summarize_purge(before: Release, after: Release, copies: DataFrame) -> DataFrame:
    """Count the deleted and remaining loans and fines per branch and month."""
    snapshots = {
        "loans_before": before.read(LOANS),
        "fines_before": before.read(FINES),
        "loans_left": after.read(LOANS),
        "fines_left": after.read(FINES),
    }
    tagged_dfs = (
        df.select("eksemplar_id", "bulan", lit(name).alias("kind"))
        for name, df in snapshots.items()
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("eksemplar_id", "bulan")
        .agg(*(count_if(col("kind") == name).alias(name) for name in snapshots))
        .join(copies.select("eksemplar_id", "cabang_id"), "eksemplar_id", "left")
        .groupBy("cabang_id", "bulan")
        .agg(*(F.sum(name).alias(name) for name in snapshots))
        .selectExpr(
            "cabang_id",
            "bulan",
            "loans_before - loans_left AS loans_deleted",
            "fines_before - fines_left AS fines_deleted",
            "loans_left",
            "fines_left",
        )
    )


def branch_month_purge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    branch_months: BranchMonths = DEFAULT_BRANCH_MONTHS,
) -> DataFrame:
    """Purge stored loans by branch and month, and report the deleted and remaining row counts.

    The first run loads the raw loans and fines. Later runs use the stored tables, so purged rows
    are not reloaded. Loans with an unknown branch or month are never purged.
    """
    warehouse = Warehouse(spark, out_dir)
    copies = read_copies(spark, data_dir)
    before = warehouse.current()
    if LOANS not in before.tables:
        before = store_loans(warehouse, read_loans(spark, data_dir))
    after = purge(warehouse, copies, branch_months)
    return summarize_purge(before, after, copies)
