"""Tests for key constraints across incremental loads. All members and loans are synthetic."""

from datetime import datetime, timezone

import pytest

from lumbung import library
from lumbung.operators.rules import unique
from lumbung.sources.warehouse import Release
from tests.support.comparison import collect_sorted, collect_stored_tables
from tests.support.rows import copy, make_loan, make_member


def test_append_validates_keys_without_reading_stored_rows_and_resumes(
    spark, data_folder, out_dir, monkeypatch
):
    orphan_loan = make_loan(2, anggota_id=5)
    first_batch_dir = data_folder(
        anggota=[make_member(1)],
        eksemplar=[copy(1)],
        peminjaman=[make_loan(1), orphan_loan],
    )
    conflicting_members = [
        make_member(2, email="m1@example.test"),
        make_member(3, nomor_anggota="M2"),
    ]
    loans = [
        make_loan(1),
        orphan_loan,
        orphan_loan,
        make_loan(3, anggota_id=2),
        make_loan(4, eksemplar_id=9),
    ]
    members = [
        make_member(1, nama_depan="Changed"),
        *conflicting_members,
        make_member(4, email=None),
        make_member(5),
    ]
    second_batch_dir = data_folder(
        anggota=members, eksemplar=[copy(1)], peminjaman=loans
    )
    library.checked_append(spark, first_batch_dir, out_dir)
    tables_before = collect_stored_tables(spark, out_dir)

    def fail_on_loans(release, table, *args):
        if table == "peminjaman":
            raise InterruptedError
        return original_append(release, table, *args)

    original_append = Release.append
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Release, "append", fail_on_loans)
        patch.setattr(
            Release, "read", lambda _, table: pytest.fail(f"{table} was read")
        )
        library.checked_append(spark, second_batch_dir, out_dir, run=2)
    assert collect_stored_tables(spark, out_dir) == tables_before

    resumed_at = datetime.now(timezone.utc).replace(tzinfo=None)
    assert [
        row[1:]
        for row in collect_sorted(
            library.checked_append(spark, second_batch_dir, out_dir, run=2)
        )
    ] == [
        (1, 1, None),
        (2, None, "duplicate_email"),
        (3, None, "duplicate_number"),
        (4, None, "missing_value"),
        (5, 2, None),
        (1, 1, None),
        (2, 2, "unknown_member"),
        (3, None, "unknown_member"),
        (4, None, "unknown_copy"),
    ]
    tables_after = collect_stored_tables(spark, out_dir)
    existing_member, new_member = tables_after["anggota"]
    assert existing_member == tables_before["anggota"][0]
    assert (
        existing_member.last_update
        < new_member.last_update
        == tables_after["peminjaman"][1].last_update
        < resumed_at
    )

    library.checked_append(spark, second_batch_dir, out_dir, run=2)
    assert collect_stored_tables(spark, out_dir) == tables_after
    with pytest.raises(ValueError, match="another delivery"):
        library.checked_append(spark, first_batch_dir, out_dir, run=2)
