"""Data quality rules for the raw tables, grouped by constraint type and table."""

from lumbung.bank.tables import MAX_NOTE_LENGTH, TRANSACTION_STATUSES
from lumbung.library.model import FINE_METHODS, LOAN_DATE_CHECKS
from lumbung.operators.rules import (
    Check,
    in_list_sql,
    max_length,
    not_null,
    foreign_key,
    unique,
)

REQUIRED_VALUES = {
    "transaksi": not_null("tanggal_transaksi", "jumlah", "status"),
    "peminjaman": not_null("tanggal_pinjam", "eksemplar_id", "anggota_id"),
    "anggota": not_null("nama_depan", "email"),
    "eksemplar": not_null("cabang_id"),
}

LENGTH_LIMITS = {
    "transaksi": [max_length("keterangan", MAX_NOTE_LENGTH)],
    "anggota": [
        max_length("nama_depan", 80),
        max_length("nama_belakang", 80),
        max_length("email", 150),
    ],
    "eksemplar": [max_length("judul", 250)],
}

UNIQUE_KEYS = {
    "transaksi": [unique("transaksi_id")],
    "peminjaman": [unique("peminjaman_id")],
    "anggota": [unique("nomor_anggota"), unique("email")],
    "eksemplar": [unique("kode_eksemplar")],
    "rekening": [unique("nomor_rekening")],
    "krs": [unique("mahasiswa_id", "kelas_id")],
}

FOREIGN_KEYS = {
    "ride_order": [
        foreign_key("user_id", "ride_person", "person_id"),
        foreign_key("driver_id", "ride_person", "person_id"),
        foreign_key("zona_pickup_id", "zona", "zona_id"),
        foreign_key("zona_dropoff_id", "zona", "zona_id"),
        foreign_key("promo_id", "promo"),
    ],
    "ride_person": [foreign_key("atasan_id", "ride_person", "person_id")],
    "peminjaman": [
        foreign_key("anggota_id", "anggota"),
        foreign_key("eksemplar_id", "eksemplar"),
    ],
    "transaksi": [
        foreign_key("rekening_id", "rekening"),
        foreign_key("rekening_penerima_id", "rekening", "rekening_id"),
    ],
}

CHECKS = {
    "transaksi": [
        Check("amount_positive", "jumlah > 0"),
        Check("transaction_status", in_list_sql("status", TRANSACTION_STATUSES)),
        Check("transfer_accounts", "rekening_id != rekening_penerima_id"),
        Check(
            "alert_score",
            "forall(fraud_alert, alert -> alert.risk_score BETWEEN 0 AND 100)",
        ),
    ],
    "peminjaman": [
        *LOAN_DATE_CHECKS,
        Check("fine_positive", "denda.jumlah > 0"),
        Check("fine_method", in_list_sql("denda.metode", FINE_METHODS)),
    ],
    "krs": [Check("score_range", "nilai_akhir BETWEEN 0 AND 100")],
    "produksi": [Check("target_positive", "target_jumlah > 0")],
}
