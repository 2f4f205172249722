"""Tests for cascading deletes along foreign keys. All accounts and transactions are synthetic."""

import pytest

from lumbung import bank
from lumbung.operators.rules import foreign_key
from lumbung.sources.warehouse import Release, Warehouse
from tests.support.comparison import collect_sorted, collect_stored_tables
from tests.support.rows import account, make_request


def test_account_deletion_cascades_to_dependent_rows(
    spark, data_folder, out_dir, monkeypatch
):
    # Both accounts have a loan with the same id; delete only the closed account's instalments.
    holdings = dict(
        kartu=[{}, None], pinjaman=[dict(pinjaman_id=7, tenor=2), dict(tenor=0), None]
    )
    alerts = dict(fraud_alert=[{}, None], cabang_id=1)
    data_dir = data_folder(
        rekening=[
            account(1, status="DITUTUP", **holdings),
            account(2, **holdings),
            account(3),
        ],
        transaksi=[
            *[make_request(1, rekening_penerima_id=1, **alerts)] * 2,
            make_request(2, rekening_id=2, rekening_penerima_id=1, **alerts),
            make_request(3, rekening_id=2, **alerts),
            make_request(4, rekening_id=None, rekening_penerima_id=99),
        ],
    )
    assert collect_sorted(bank.account_purge(spark, data_dir, out_dir)) == [
        ("fraud_alert", 1, 2, 1),
        ("jadwal_angsuran", 1, 2, 2),
        ("kartu", 1, 1, 1),
        ("pinjaman", 1, 2, 2),
        ("rekening", 1, 1, 2),
        ("transaksi", None, 0, 1),
        ("transaksi", 1, 2, 1),
    ]
    warehouse = Warehouse(spark, out_dir)
    tables_after_purge = warehouse.current().tables
    assert (
        bank.delete_accounts(spark, out_dir, accounts=[1, 99])
        .filter("deleted > 0")
        .isEmpty()
    )
    assert warehouse.current().tables == tables_after_purge

    def fail_on_fraud_alerts(release, table, *args):
        if table == "fraud_alert":
            raise InterruptedError
        original_rewrite(release, table, *args)

    original_rewrite = Release.rewrite
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Release, "rewrite", fail_on_fraud_alerts)
        bank.delete_accounts(spark, out_dir, accounts=[2])
    assert warehouse.current().tables == tables_after_purge

    bank.delete_accounts(spark, out_dir, accounts=[2])
    remaining_ids = {
        name: [row[0] for row in rows]
        for name, rows in collect_stored_tables(spark, out_dir).items()
    }
    assert {table: ids for table, ids in remaining_ids.items() if ids} == {
        "rekening": [3],
        "transaksi": [4],
    }


def test_delete_accounts_raises_on_missing_tables(spark, out_dir):
    with pytest.raises(ValueError, match="lacks the tables"):
        bank.delete_accounts(spark, out_dir, accounts=[1])
