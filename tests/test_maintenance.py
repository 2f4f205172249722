"""Tests for appends and purges that modify stored tables in separate runs."""

from datetime import date, datetime

import pytest

from lumbung import library
from lumbung.bank.history import TransactionHistory
from lumbung.cli import main
from lumbung.plans.maintenance import append_delivery, purge_loans
from lumbung.sources.warehouse import Release
from tests.support.comparison import collect_sorted, collect_stored_tables
from tests.support.rows import copy, make_loan, make_member, make_request

SEPTEMBER = date(2024, 9, 1)
OCTOBER = date(2024, 10, 1)
LOANS = [
    make_loan(1, fine=1),
    make_loan(1, fine=1),
    make_loan(2, tanggal_pinjam=datetime(2024, 10, 1)),
]


def test_purged_rows_are_not_reloaded_by_later_purges(spark, data_folder, out_dir):
    data_dir = data_folder(eksemplar=[copy(1)], peminjaman=LOANS)

    def purge_month(month):
        return collect_sorted(
            library.branch_month_purge(
                spark, data_dir, out_dir, branch_months=[(1, month)]
            )
        )

    assert purge_month(SEPTEMBER) == [
        (1, SEPTEMBER, 1, 1, 0, 0),
        (1, OCTOBER, 0, 0, 1, 0),
    ]
    assert purge_month(SEPTEMBER) == [(1, OCTOBER, 0, 0, 1, 0)]
    assert purge_month(OCTOBER) == [(1, OCTOBER, 1, 0, 0, 0)]
    assert collect_stored_tables(spark, out_dir) == {
        "peminjaman": [],
        "pembayaran_denda": [],
    }


def test_interleaved_appends_and_purges(spark, data_folder, out_dir):
    data_dir = data_folder(
        anggota=[make_member(1)],
        eksemplar=[copy(1)],
        peminjaman=[*LOANS, make_loan(3, fine=1, tanggal_pinjam=None)],
        transaksi=[
            make_request(1),
            make_request(1),
            make_request(2, tanggal_transaksi=None),
        ],
    )

    def collect_counts(summary_df):
        """Return (inserted, deleted, stored) counts for members, fines, loans and transactions."""
        return [row[1:] for row in collect_sorted(summary_df)]

    loans_summary_df = append_delivery(spark, data_dir, out_dir, tables=["peminjaman"])
    assert collect_counts(loans_summary_df) == [
        (0, 0, 0),
        (1, 0, 1),
        (2, 0, 2),
        (0, 0, 0),
    ]
    full_summary_df = append_delivery(spark, data_dir, out_dir)
    assert collect_counts(full_summary_df) == [
        (1, 0, 1),
        (0, 0, 1),
        (0, 0, 2),
        (1, 0, 1),
    ]
    purge_summary_df = purge_loans(
        spark, data_dir, out_dir, branch_months=[(1, SEPTEMBER)]
    )
    assert collect_counts(purge_summary_df) == [
        (0, 0, 1),
        (0, 1, 0),
        (0, 1, 1),
        (0, 0, 1),
    ]

    path_args = ["--data", data_dir, "--out", out_dir]
    main(["run", "plans.append_delivery", *path_args])
    main(["run", "plans.purge_loans", "branch_months=1:2024-10-01", *path_args])
    tables = collect_stored_tables(spark, out_dir)
    table_names = ("peminjaman", "pembayaran_denda", "peminjaman_rejects")
    assert [[row.peminjaman_id for row in tables[name]] for name in table_names] == [
        [1],
        [1],
        [3],
    ]
    assert TransactionHistory(spark, out_dir).rejects().count() == 1


def test_loans_and_fines_are_appended_atomically(
    spark, data_folder, out_dir, monkeypatch
):
    original_append = Release.append

    def fail_on_fines(release, table, *args):
        if table == "pembayaran_denda":
            raise InterruptedError
        return original_append(release, table, *args)

    monkeypatch.setattr(Release, "append", fail_on_fines)
    with pytest.raises(InterruptedError):
        append_delivery(
            spark, data_folder(peminjaman=LOANS), out_dir, tables=["peminjaman"]
        )
    assert collect_stored_tables(spark, out_dir) == {}


def test_purge_raises_without_stored_loans(spark, data_folder, out_dir):
    with pytest.raises(ValueError, match="stored loans"):
        purge_loans(spark, data_folder(), out_dir, branch_months=[(1, SEPTEMBER)])
