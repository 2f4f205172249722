"""Due dates and fines for late returns."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_diff, greatest, lit, when

from lumbung.functions.numeric import zero_if_null
from lumbung.functions.temporal import add_interval
from lumbung.library.tables import read_copies, read_loans
from lumbung.operators.joins import lookup
from lumbung.sources.warehouse import Warehouse

# The standard loan term, and the fine per calendar day late.
LOAN_TERM_DAYS = 14
DAILY_FINE_RATE = Decimal("1.75")


def assess_returns(
    loans: DataFrame, copies: DataFrame, term_days: int, daily_rate: Decimal
) -> DataFrame:
    """Compute the status and fine of each returned loan, judging lateness from its dates only.

    Lateness is counted in calendar days, so a return at any time on the due date is on time. The
    fine is the daily rate times the days late plus the copy's surcharge, payable one day after the
    return. Loans of unknown copies are dropped.
    """
    due_date = coalesce(
        "tanggal_jatuh_tempo", add_interval("tanggal_pinjam", days=term_days)
    )
    is_late = col("days_late") > 0
    fine = col("days_late") * lit(daily_rate) + zero_if_null("biaya_tambahan")
    return (
        lookup(loans, copies.select("eksemplar_id", "biaya_tambahan"), "eksemplar_id")
        .withColumn("due", due_date)
        .withColumn("days_late", greatest(date_diff("tanggal_kembali", "due"), lit(0)))
        .select(
            "peminjaman_id",
            "due",
            "days_late",
            when(is_late, "terlambat").otherwise("dikembalikan").alias("status"),
            when(is_late, fine.cast("decimal(14,2)")).alias("jumlah"),
            when(is_late, add_interval("tanggal_kembali", days=1)).alias(
                "tanggal_bayar"
            ),
        )
    )


def late_fees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    term_days: int = LOAN_TERM_DAYS,
    daily_rate: Decimal = DAILY_FINE_RATE,
) -> DataFrame:
    """Classify each return as late or on time and calculate the fines owed.

    Publishes the returns as ``pengembalian`` and one fine per late return as ``denda``.
    """
    timestamp_cols = ("tanggal_pinjam", "tanggal_jatuh_tempo", "tanggal_kembali")
    is_returned = col("tanggal_pinjam").isNotNull() & col("tanggal_kembali").isNotNull()
    loans = read_loans(
        spark, data_dir, "eksemplar_id", *timestamp_cols, where=is_returned
    )
    assessed = assess_returns(
        loans, read_copies(spark, data_dir), term_days, daily_rate
    )
    with Warehouse(spark, out_dir).release() as release:
        returns = release.replace("pengembalian", assessed)
        release.replace("denda", returns.filter("days_late > 0").drop("due", "status"))
    return returns
