"""Factories for valid raw rows with per-field overrides. All data is synthetic."""

from datetime import date, datetime
from decimal import Decimal


def account(number: int, **changes) -> dict:
    """Build an active account owned by the customer with the same ID."""
    row = dict(rekening_id=number, nasabah_id=number, cabang_id=1)
    row |= dict(saldo=Decimal(50), status="AKTIF")
    return row | changes


def make_request(number: int, **changes) -> dict:
    """Build a successful deposit of 10 to account 1."""
    row = dict(
        transaksi_id=number, nasabah_id=1, rekening_id=1, kode_jenis=1, kode_channel=1
    )
    row |= dict(
        tanggal_transaksi=datetime(2025, 1, 1), jumlah=Decimal(10), status="BERHASIL"
    )
    return row | changes


def make_member(number: int, **changes) -> dict:
    """Build an active member of branch 1."""
    row = dict(
        anggota_id=number, nomor_anggota=f"M{number}", cabang_id=1, nama_depan="Ayu"
    )
    row |= dict(
        email=f"m{number}@example.test", tanggal_daftar=date(2024, 1, 1), aktif=True
    )
    return row | changes


def copy(number: int, **changes) -> dict:
    """Build an available copy of the book with the same ID, in branch 1."""
    row = dict(
        eksemplar_id=number, kode_eksemplar=f"C{number}", buku_id=number, cabang_id=1
    )
    row |= dict(
        judul=f"Book {number}", tanggal_perolehan=date(2020, 1, 1), status="tersedia"
    )
    return row | changes


def make_loan(number: int, fine: int | None = None, **changes) -> dict:
    """Build a September 2024 loan of copy 1 to member 1, with a paid fine if ``fine`` is given."""
    row = dict(
        peminjaman_id=number, eksemplar_id=1, anggota_id=1, status="dikembalikan"
    )
    row |= dict(tanggal_pinjam=datetime(2024, 9, 2))
    if fine is not None:
        row |= dict(denda=dict(jumlah=Decimal(fine), metode="tunai", status="berhasil"))
    return row | changes


def make_enrolment(number: int, **changes) -> dict:
    """Build an enrolment request from student 1 for class 1."""
    return (
        dict(baris_id=number, mahasiswa_id=1, kelas_id=1, status="DIAJUKAN") | changes
    )
