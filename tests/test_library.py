from datetime import date, datetime
from decimal import Decimal

import pytest

from lumbung import library
from lumbung.library import purge
from lumbung.library.members import append_members
from lumbung.library.tables import read_copies, read_loans, read_members
from lumbung.sources.warehouse import Release, Warehouse
from tests.support.comparison import collect_sorted, collect_stored_tables
from tests.support.rows import copy, make_loan, make_member


def test_late_fees_count_calendar_days(spark, data_folder, out_dir):
    due_at = datetime(2025, 3, 1, 23)
    return_times = {1: datetime(2025, 3, 2, 1), 2: datetime(2025, 3, 1, 23, 59)}
    loans = [
        make_loan(n, tanggal_jatuh_tempo=due_at, tanggal_kembali=returned_at)
        for n, returned_at in return_times.items()
    ]
    data_dir = data_folder(
        eksemplar=[copy(1, biaya_tambahan=Decimal(10))], peminjaman=loans * 2
    )
    for _ in range(2):
        library.late_fees(spark, data_dir, out_dir, daily_rate=Decimal("0.125"))
    fines = collect_stored_tables(spark, out_dir)["denda"]
    assert fines == [(1, 1, Decimal("10.13"), datetime(2025, 3, 3, 1))]


def test_append_members_skips_existing_rows_and_applies_defaults(
    spark, data_folder, out_dir
):
    warehouse = Warehouse(spark, out_dir)
    append_members(
        warehouse,
        read_members(spark, data_folder(anggota=[make_member(1, aktif=None)])),
        1,
    )
    next_batch_df = read_members(
        spark, data_folder(anggota=[make_member(1), make_member(2)])
    ).drop("aktif")
    for batch_id in (2, 3):
        stored_df = append_members(warehouse, next_batch_df, batch_id)
    actual_df = stored_df.select("anggota_id", "delivery", "aktif", "valid_until")
    assert collect_sorted(actual_df) == [
        (1, 1, None, date(2024, 12, 31)),
        (2, 2, True, date(2024, 12, 31)),
    ]


def test_purge_is_atomic_and_idempotent(spark, data_folder, out_dir, monkeypatch):
    loans = [
        make_loan(1, fine=1),
        make_loan(2, fine=1, eksemplar_id=2),
        make_loan(3, fine=1, tanggal_pinjam=datetime(2024, 10, 1)),
        make_loan(4, tanggal_pinjam=None),
    ]
    data_dir = data_folder(eksemplar=[copy(1), copy(2, cabang_id=2)], peminjaman=loans)
    warehouse = Warehouse(spark, out_dir)
    copies_df = read_copies(spark, data_dir)
    branch_months = [(1, date(2024, 9, 15))]
    purge.store_loans(warehouse, read_loans(spark, data_dir))
    tables_before = collect_stored_tables(spark, out_dir)
    original_rewrite = Release.rewrite

    def fail_on_fines(release, table, *args):
        if table == purge.FINES:
            raise InterruptedError
        return original_rewrite(release, table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Release, "rewrite", fail_on_fines)
        purge.purge(warehouse, copies_df, branch_months)
    assert collect_stored_tables(spark, out_dir) == tables_before

    for _ in range(2):
        purge.purge(warehouse, copies_df, branch_months)
        assert collect_stored_tables(spark, out_dir) == {
            table: rows[1:] for table, rows in tables_before.items()
        }
