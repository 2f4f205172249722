"""Tests for account statements and loan repayments. All accounts and transactions are synthetic."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lumbung import bank
from lumbung.bank.statements import StatementStore
from lumbung.sources.warehouse import Warehouse
from tests.support.comparison import collect_sorted, collect_stored_tables
from tests.support.rows import account, make_request

ENTRIES, BUSY = 60_000, 7


def count_scanned_rows(df):
    """Execute a shuffle-free plan and return the number of rows read by its file scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture(scope="module")
def large_store(spark, scattered, tmp_path_factory):
    """Write a skewed store (one account has a third of the entries) and open it in another session."""
    accounts_df = spark.range(500).selectExpr(
        "id AS rekening_id", "id AS nasabah_id", "5.00 AS saldo"
    )
    entries_df = spark.range(ENTRIES).selectExpr(
        f"if(id % 3 = 0, {BUSY}, pmod(xxhash64(id), 500)) AS rekening_id",
        "id AS transaksi_id",
        "timestamp_ntz '2025-01-01' + make_dt_interval(0, 0, id) AS tanggal_transaksi",
        "1.00 AS amount",
    )
    root = str(tmp_path_factory.mktemp("statements"))
    StatementStore.write(
        Warehouse(spark, root), accounts_df, entries_df, 16, row_group_bytes=1 << 16
    )
    return StatementStore(Warehouse(scattered, root).current(), lines_per_task=1_000)


def test_bucketed_tables_join_without_shuffle(large_store, capsys):
    large_store.entries.join(large_store.accounts, "rekening_id").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_lookups_use_data_skipping_and_bucket_pruning(large_store, capsys):
    assert (
        0
        < count_scanned_rows(large_store.entries.filter("transaksi_id = 30001"))
        < ENTRIES / 10
    )
    assert (
        0
        < count_scanned_rows(large_store.entries.filter("rekening_id = 123"))
        < ENTRIES / 10
    )
    large_store.statement(123).explain("formatted")
    assert (
        len(re.findall("SelectedBucketsCount: 1 out of 16", capsys.readouterr().out))
        == 2
    )


def test_skewed_account_statement_is_complete_when_read_is_split(large_store):
    statements_df = large_store.all_statements().filter("balance = 5 + line_no")
    line_counts = (
        statements_df.groupBy("rekening_id").agg(count("*"), F.max("line_no")).collect()
    )
    assert sum(row[1] for row in line_counts) == ENTRIES and all(
        row[1] == row[2] for row in line_counts
    )
    assert (
        count_scanned_rows(large_store.entries.filter("line_no <= 1000"))
        < 0.75 * ENTRIES
    )


def test_filtered_statement_lines_match_full_statement(spark, data_folder, out_dir):
    def make_transaction(day, transaction_id, **overrides):
        return make_request(
            transaction_id,
            tanggal_transaksi=datetime(2025, 1, day, 23, 59),
            **overrides,
        )

    transfer = dict(kode_jenis=4, jumlah=Decimal(100))
    transactions = [
        make_transaction(3, 1),
        make_transaction(3, 1),
        make_transaction(1, 2, kode_jenis=8),
        make_transaction(1, 3, status="GAGAL"),
    ]
    transactions += [
        make_transaction(2, 3 + n, rekening_penerima_id=n, **transfer)
        for n in (1, 2, 9)
    ]
    data_dir = data_folder(
        rekening=[account(1), account(2, saldo=None)], transaksi=transactions
    )
    lines = collect_sorted(bank.account_statements(spark, data_dir, out_dir))
    assert [(*line[:2], line[3], *line[5:]) for line in lines] == [
        (1, 1, 3, 10, -50),
        (1, 2, 1, -10, 40),
        (1, 5, 2, -100, -60),
        (2, 5, 1, 100, 100),
    ]
    assert collect_sorted(bank.account_statements(spark, data_dir, out_dir)) == lines

    day = date(2025, 1, 2)
    single_day_df = bank.fetch_statement(
        spark, out_dir, account=1, first_day=day, last_day=day
    )
    assert collect_sorted(single_day_df) == [lines[2]]
    assert (
        collect_sorted(bank.fetch_statement(spark, out_dir, transaction=5)) == lines[2:]
    )
    assert collect_sorted(bank.fetch_statement(spark, out_dir, transaction=3)) == []


def test_payments_are_allocated_to_instalments_in_due_date_order(
    spark, data_folder, out_dir
):
    def make_bank_loan(amount, term_months, disbursed_at):
        terms = dict(
            jumlah_pinjaman=Decimal(amount), suku_bunga=Decimal(0), status="AKTIF"
        )
        return terms | dict(tenor=term_months, tanggal_pencairan=disbursed_at)

    def make_payment(transaction_id, amount, paid_at, **overrides):
        payment_fields = dict(
            kode_jenis=7, jumlah=Decimal(amount), tanggal_transaksi=paid_at
        )
        return make_request(transaction_id, **payment_fields, **overrides)

    on_time = datetime(2025, 1, 31, 23, 59)
    late = datetime(2025, 3, 8, 23, 59)
    loans = [
        make_bank_loan(30, 3, datetime(2024, 12, 31)),
        make_bank_loan(5, 1, datetime(2025, 1, 10)),
    ]
    payments = [
        make_payment(1, 10, on_time),
        make_payment(2, 9, late),
        make_payment(3, 99, datetime(2025, 3, 9)),
    ]
    payments += [make_payment(n, 5, on_time, rekening_id=2) for n in (4, 5)]
    accounts = [account(1, pinjaman=loans), account(2, pinjaman=loans[1:])]
    data_dir = data_folder(rekening=accounts, transaksi=payments)

    assert collect_sorted(bank.loan_repayments(spark, data_dir, out_dir)) == [
        (1, 1, 1, date(2025, 1, 31), 10, 10, on_time, "DIBAYAR"),
        (1, 1, 2, date(2025, 2, 28), 10, 4, None, "BELUM_DIBAYAR"),
        (1, 1, 3, date(2025, 3, 31), 10, 0, None, "BELUM_JATUH_TEMPO"),
        (1, 2, 1, date(2025, 2, 10), 5, 5, late, "TERLAMBAT"),
        (2, 1, 1, date(2025, 2, 10), 5, 5, on_time, "DIBAYAR"),
    ]
    tables = collect_stored_tables(spark, out_dir)
    allocations = [
        (row[0], row.loan_pos, row.angsuran_ke) for row in tables["pembayaran_angsuran"]
    ]
    assert allocations == [(1, 1, 1), (2, 2, 1), (4, 1, 1)]
    assert [row[0] for row in tables["pembayaran_angsuran_rejects"]] == [5]
