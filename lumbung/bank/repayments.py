"""Allocation of payments to the instalment schedules of open loans."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lumbung.bank.loans import DEFAULTED, INSTALMENTS, RUNNING, instalments, read_loans
from lumbung.bank.tables import (
    INSTALMENT,
    has_type,
    is_settled_transaction,
    read_requests,
)
from lumbung.defaults import REPORTING_DAY
from lumbung.functions.numeric import MONEY_TOTAL
from lumbung.functions.temporal import midnight
from lumbung.operators.allocation import allocate_payments_fifo
from lumbung.operators.rules import apply_checks, require_true
from lumbung.sources.warehouse import REJECT_REASON, Warehouse

PAYMENTS_TABLE = "pembayaran_angsuran"

# Instalment statuses: paid on time, paid late, due but unpaid, and not yet due.
PAID = "DIBAYAR"
LATE = "TERLAMBAT"
UNPAID = "BELUM_DIBAYAR"
NOT_DUE = "BELUM_JATUH_TEMPO"


def build_instalment_schedule(loans: DataFrame) -> DataFrame:
    """Return positive monthly amounts due (principal + interest) on active and defaulted loans."""
    is_open = col("status").isin(RUNNING, DEFAULTED) & (col("suku_bunga") >= 0)
    schedule = instalments(loans.filter(is_open), MONEY_TOTAL).selectExpr(
        "rekening_id",
        "loan_pos",
        "angsuran_ke",
        "tanggal_jatuh_tempo AS due",
        "pokok + bunga AS amount",
    )
    return schedule.filter("amount > 0")


def apply_payments(
    schedule: DataFrame, payments: DataFrame, as_of: date
) -> dict[str, DataFrame]:
    """Allocate each account's payments to its instalments, FIFO by payment time and due date.

    Returns two tables: the instalments, with the amount ``paid``, settlement time and status at the
    end of ``as_of``; and the payments, each linked to the first instalment it was applied to.
    Payments not applied to any instalment have a ``reject_reason``.
    """
    payments = payments.selectExpr(
        "transaksi_id",
        "rekening_id",
        "tanggal_transaksi AS tanggal_bayar",
        "jumlah AS amount",
    )
    due_order = ["due", "loan_pos", "angsuran_ke"]
    payment_order = ["tanggal_bayar", "transaksi_id"]
    allocation = allocate_payments_fifo(
        schedule, payments, "rekening_id", due_order, payment_order
    )

    paid_at = col("settled_by.tanggal_bayar")
    due_date = col("due")
    status = (
        when(paid_at.cast("date") <= due_date, PAID)
        .when(paid_at.isNotNull(), LATE)
        .when(due_date <= as_of, UNPAID)
        .otherwise(NOT_DUE)
    )
    updated_schedule = allocation.debts.withColumns(
        {"paid_at": paid_at, "status": status}
    ).drop("settled_by")
    linked_payments = apply_checks(
        allocation.payments, [require_true("no_instalment", "applied_to IS NOT NULL")]
    )
    linked_payments = linked_payments.select(
        *payments.columns,
        "applied_to.loan_pos",
        "applied_to.angsuran_ke",
        REJECT_REASON
    )
    return {INSTALMENTS: updated_schedule, PAYMENTS_TABLE: linked_payments}


def loan_repayments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = REPORTING_DAY
) -> DataFrame:
    """Apply the payments made on or before ``as_of`` and return each instalment's status.

    A payment references an account rather than a loan, so it is applied to whichever loan is due
    first, and any overpayment carries over to the next instalment. Publishes the instalments, the
    allocated payments and the unallocated payments.
    """
    before_cutoff = col("tanggal_transaksi") < midnight(as_of + timedelta(days=1))
    payment_filter = has_type(INSTALMENT) & is_settled_transaction() & before_cutoff
    columns = ("rekening_id", "tanggal_transaksi", "jumlah")
    payments = read_requests(spark, data_dir, *columns, where=payment_filter)
    tables = apply_payments(
        build_instalment_schedule(read_loans(spark, data_dir)), payments, as_of
    )
    return Warehouse(spark, out_dir).publish(tables).read(INSTALMENTS)
