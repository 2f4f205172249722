"""Tests for deletes from incrementally loaded or bucketed tables. All members are synthetic."""

import pytest

from lumbung import library
from lumbung.cli import main
from lumbung.operators.rules import foreign_key
from lumbung.sources.keyed import get_bucketed_layout, read_bucketed
from lumbung.sources.warehouse import Warehouse
from tests.support.comparison import collect_sorted
from tests.support.rows import copy, make_loan, make_member


def test_erased_members_free_unique_keys_and_are_not_restored_by_retry(
    spark, data_folder, out_dir
):
    def append_batch(run_id, members, loans):
        batch_dir = data_folder(anggota=members, eksemplar=[copy(1)], peminjaman=loans)
        library.checked_append(spark, batch_dir, out_dir, run=run_id)
        return batch_dir

    # Members 2 and 3 are quarantined for duplicating member 1's email. Loan 4 is rejected, then loaded.
    conflicting_members = [
        make_member(member_id, email="m1@example.test") for member_id in (2, 3)
    ]
    append_batch(
        1,
        [make_member(1), *conflicting_members],
        [make_loan(1), make_loan(3, anggota_id=3), make_loan(4, anggota_id=4)],
    )
    append_batch(2, [make_member(4)], [make_loan(4, anggota_id=4)])
    main(["run", "library.erase_members", "members=1,2,4,99", "--data", out_dir])
    copies_dir = append_batch(
        3,
        [make_member(4), make_member(5, nomor_anggota="M1")],
        [make_loan(5, anggota_id=1)],
    )

    assert collect_sorted(library.retry_waiting(spark, copies_dir, out_dir, run=4)) == [
        ("anggota", 3, 4, "duplicate_email"),
        ("anggota", 4, 3, None),
        ("anggota", 5, 3, None),
        ("peminjaman", 3, 4, "unknown_member"),
        ("peminjaman", 5, None, "unknown_member"),
    ]
    release = Warehouse(spark, out_dir).current()
    assert all(
        get_bucketed_layout(release, table)
        for table in release.tables
        if "_keys_" in table
    )
    assert collect_sorted(read_bucketed(release, "peminjaman_keys_peminjaman_id")) == [
        (3,)
    ]


def test_erase_and_retry_raise_on_empty_warehouse(spark, data_folder, out_dir):
    with pytest.raises(ValueError, match="no delivery of anggota"):
        library.erase_members(spark, out_dir, members=[1])
    with pytest.raises(ValueError, match="no delivery that could be retried"):
        library.retry_waiting(spark, data_folder(), out_dir)
    assert not Warehouse(spark, out_dir).current().notes
