"""Random raw tables in which every row is valid. All data is synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support.rows import (
    account,
    copy,
    make_enrolment,
    make_loan,
    make_member,
    make_request,
)


class _RandomGenerator(random.Random):
    def time(self) -> datetime:
        return datetime(2025, 3, 8) - timedelta(hours=self.randrange(24 * 430))

    def money(self) -> Decimal:
        return Decimal(self.randrange(100, 90_000)).scaleb(-2)


def generate_clean_tables(seed: int) -> dict[str, list]:
    """Generate the raw tables for all six domains."""
    chance = _RandomGenerator(seed)
    generators = (
        _library,
        _generate_trade_tables,
        _generate_clinic_tables,
        _generate_campus_tables,
        _generate_production_tables,
        _generate_bank_tables,
    )
    return {
        table: rows
        for generate in generators
        for table, rows in generate(chance).items()
    }


def _library(chance: _RandomGenerator) -> dict[str, list]:
    def generate_loan(n: int) -> dict:
        foreign_keys = dict(
            anggota_id=chance.randrange(150), eksemplar_id=chance.randrange(60)
        )
        return make_loan(
            n,
            chance.choice([None, n + 1]),
            tanggal_pinjam=chance.time(),
            **foreign_keys,
        )

    return {
        "anggota": [
            make_member(n, cabang_id=n % 2, aktif=chance.random() < 0.7)
            for n in range(150)
        ],
        "eksemplar": [copy(n, cabang_id=n % 8, kategori=["novel"]) for n in range(60)],
        "peminjaman": list(map(generate_loan, range(400))),
    }


def _generate_trade_tables(chance: _RandomGenerator) -> dict[str, list]:
    """Generate trade tables. Order status is independent of line items, and line price of list price."""

    def generate_line_item(order_id: int, part_id: int) -> tuple:
        amounts = float(chance.randint(1, 9)), float(chance.money()), 0.0, 0.0
        status_fields = chance.choice("ANR"), chance.choice("FFO"), chance.time()
        return order_id, part_id, part_id % 9, 1, *amounts, *status_fields

    def generate_order(n: int) -> tuple:
        return n, chance.randrange(80), chance.choice("FFOP"), 0.0, chance.time()

    return {
        "nation": [(n, f"Country {n}") for n in range(2)],
        "supplier": [(n, f"Supplier {n}", n % 2) for n in range(9)],
        "customer": [(n, f"Customer {n}") for n in range(80)],
        "part": [(n, f"Part {n}", "", f"Type {n % 2}", 1, 1.0 + n) for n in range(90)],
        "orders": list(map(generate_order, range(250))),
        "lineitem": [
            generate_line_item(n, part_id)
            for n in range(250)
            for part_id in chance.sample(range(90), 3)
        ],
        "stok": [
            (n, n, n % 9, chance.randrange(9), 4, chance.time()) for n in range(90)
        ],
    }


def _generate_clinic_tables(chance: _RandomGenerator) -> dict[str, list]:
    def generate_visit(n: int) -> tuple:
        doctor_id = chance.randrange(8)
        status = chance.choice(["SELESAI", "SELESAI", "DIPERIKSA"])
        treatment = doctor_id, chance.randrange(90), chance.money()
        return n, chance.randrange(80), doctor_id, chance.time(), status, *treatment

    return {
        "pasien": [(n, f"Patient {n}") for n in range(80)],
        "petugas": [(n, f"Clerk {n}", n) for n in range(8)],
        "dokter": [(n, f"Doctor {n}", "heart", [n]) for n in range(8)],
        "obat": [(n, f"Drug {n}", "x", chance.money()) for n in range(90)],
        "catatan_kunjungan": list(map(generate_visit, range(500))),
    }


def _generate_campus_tables(chance: _RandomGenerator) -> dict[str, list]:
    def generate_enrolment(n: int, student_id: int, class_id: int) -> dict:
        course, term = class_id // 4, class_id % 4 + 1
        return make_enrolment(
            n, mahasiswa_id=student_id, kelas_id=class_id, status="DISETUJUI"
        ) | {
            **dict(
                krs_id=chance.choice([None, n]),
                tanggal_ambil=chance.time(),
                periode=term,
            ),
            **dict(
                angkatan=2021, prodi_id=student_id % 2, nilai_akhir=Decimal(50 + n % 47)
            ),
            **dict(
                kode_mk=f"MK{course}", prasyarat=[f"MK{course - 1}"] * bool(course % 4)
            ),
            **dict(ukt_jumlah=Decimal(100 + student_id), ukt_status="BERHASIL"),
        }

    pairs = [
        (student_id, class_id)
        for student_id in range(60)
        for class_id in chance.sample(range(160), 5)
    ]
    return {"krs": [generate_enrolment(n, *pair) for n, pair in enumerate(pairs)]}


def _generate_production_tables(chance: _RandomGenerator) -> dict[str, list]:
    def generate_production_run(n: int) -> tuple:
        start, product_id = chance.time(), n % 6
        times = (start, start + timedelta(days=9))
        output = (chance.money(), chance.money())
        array_fields = [(1, True, "B1", Decimal(product_id + 1))], [
            ("B1", chance.money())
        ]
        sizes = Decimal(10), Decimal(1)
        return (
            n,
            product_id,
            "tools",
            n % 3,
            *times,
            Decimal(50),
            "SELESAI",
            *output,
            *sizes,
            *array_fields,
        )

    return {"produksi": list(map(generate_production_run, range(300)))}


def _generate_bank_tables(chance: _RandomGenerator) -> dict[str, list]:
    """Generate bank tables. A transaction's branch may differ from its account's branch."""

    def generate_account(n: int) -> dict:
        card = n, date(2020, 1, 1), date(2030, 1, 1), "AKTIF"
        disbursed_at = datetime(2020 + n % 5, 1, 1)
        status = chance.choice(["AKTIF", "LUNAS", "MACET"])
        terms = (
            Decimal("0.1"),
            3,
            disbursed_at,
            status,
            chance.randrange(1000),
            None,
            None,
        )
        loans = [(loan_id, chance.money(), *terms) for loan_id in (100 + n, n)]
        account_fields = dict(
            nomor_rekening=f"R{n}", tanggal_buka=date(2020, 1, 1), cabang_id=n % 2
        )
        return account(
            n, saldo=chance.money(), kartu=[card], pinjaman=loans, **account_fields
        )

    def generate_transaction(n: int) -> dict:
        account_id = chance.choice([0, chance.randrange(50)])
        type_code = chance.randint(1, 4)
        row = make_request(
            n, nasabah_id=account_id, rekening_id=account_id, kode_jenis=type_code
        )
        row |= dict(cabang_id=chance.randrange(2), tanggal_transaksi=chance.time())
        row |= dict(jumlah=chance.money() * (50 if n % 20 == 0 else 1))
        if type_code == 3:
            row |= dict(
                merchant_id=chance.randrange(99),
                kategori_merchant="food",
                kode_channel=5,
            )
        if type_code == 4:
            row |= dict(rekening_penerima_id=account_id ^ 1)
        return row | dict(
            fraud_alert=[("TINGGI", chance.time(), Decimal(90), "BARU")] * (n % 2)
        )

    def generate_login(n: int) -> tuple:
        return (
            n,
            chance.randrange(2),
            chance.randrange(3),
            chance.time(),
            "192.0.2.1",
            "BERHASIL",
        )

    return {
        "rekening": list(map(generate_account, range(50))),
        "transaksi": list(map(generate_transaction, range(600))),
        "aktivitas_login": list(map(generate_login, range(600))),
        "pengajuan_pinjaman": [(n, n, n % 40, "Loan", "DISETUJUI") for n in range(150)],
    }
