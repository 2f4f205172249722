"""Generate random raw tables with edge-case values. All data is synthetic.

Values are drawn from small pools, so ties, collisions and boundary cases are frequent. Foreign key
columns are skewed, with one hot key in a third of the rows, and nullable columns include nulls.
"""

import math
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from lumbung.sources.schemas import RAW_SCHEMAS, DEDUP_ID_COLUMNS

LARGEST_ID = 2**63 - 1

TEXTS = [
    *(
        "Ayu",
        "ayu",
        " Ayu ",
        "Budi",
        "",
        " ",
        "null",
        "\\N",
        "#1",
        "a,b",
        '"',
        '""',
        'x "y", z',
    ),
    *(
        "end\\",
        '\\"',
        "two\nlines",
        "\r",
        "cr\r\nlf",
        "\n",
        "tab\t",
        "nul\0",
        "\ufeffmark",
    ),
    *("\u00e9", "e\u0301", "\uff5e", "\U0001f600" * 80, "x" * 81, "y" * 250, "z" * 251),
]
ADDRESSES = [
    *(
        "192.0.2.1",
        "0.0.0.0",
        "255.255.255.255",
        "198.51.100.249",
        "192.0.2.256",
        "192.0.2.01",
    ),
    *(
        "192.0.2.1\n",
        " 192.0.2.1",
        "192.0.2",
        "192.0.2.1.1",
        "192.0.2.1:80",
        "2001:db8::1",
        "",
    ),
    "192.0.2.\u0661",
]
# Reporting period boundaries, month ends, a DST gap in some time zones, and outlier timestamps.
EDGE_TIMES = [
    boundary + timedelta(microseconds=offset)
    for boundary in (
        *(
            datetime(2024, 3, 8),
            datetime(2024, 10, 1),
            datetime(2025, 4, 1),
            datetime(2024, 1, 31),
        ),
        *(datetime(2024, 2, 29), datetime(2024, 3, 10, 2, 30), datetime(2023, 1, 1)),
        *(datetime(1970, 1, 1), datetime(1582, 10, 10), datetime(2025, 6, 1)),
    )
    for offset in (-1, 0)
]

ROW_COUNTS = {
    **dict(
        zona=8, promo=12, ride_person=90, ride_order=700, anggota=700, eksemplar=300
    ),
    **dict(
        peminjaman=900, rekening=200, transaksi=4000, aktivitas_login=2500, krs=2500
    ),
    **dict(
        produksi=1500,
        orders=700,
        lineitem=2000,
        part=150,
        customer=60,
        supplier=40,
        nation=4,
    ),
    **dict(pasien=40, petugas=12, dokter=10, obat=20, catatan_kunjungan=500),
    **dict(pengajuan_pinjaman=1200, stok=300),
}
KEY_RANGES = {
    **dict(
        user_id=95,
        driver_id=95,
        atasan_id=95,
        anggota_id=400,
        eksemplar_id=310,
        buku_id=120,
    ),
    **dict(
        nasabah_id=30,
        rekening_id=210,
        rekening_penerima_id=210,
        merchant_id=60,
        promo_id=14,
    ),
    **dict(
        mahasiswa_id=150, kelas_id=20, krs_id=3000, produk_id=9, bom_id=3, pabrik_id=4
    ),
    **dict(o_custkey=62, l_orderkey=710, l_partkey=155, l_suppkey=42, kartu_id=900),
    **dict(
        pinjaman_id=900,
        pasien_id=42,
        obat_id=22,
        perangkat_id=5,
        produk_pinjaman_id=300,
    ),
    **dict(pengajuan_id=5000),
}
NEVER_NULL = {"peran", "buku_id", "judul", "l_orderkey", "pengajuan_id"}
NEVER_NULL |= {"produksi.produk_id", "rekening.nasabah_id"}
TABLES_WITHOUT_IDS = ("lineitem", "pengajuan_pinjaman")

_OUTCOMES = ["BERHASIL"] * 8 + ["GAGAL", "MENUNGGU", "berhasil", "BERHASIL "]
VALUE_POOLS = {
    "peran": ["user", "user", "driver", "driver", "driver", "Driver"],
    "ride_order.status": ["selesai"] * 4
    + ["dibatalkan", "dalam_perjalanan", "Selesai", ""],
    "eksemplar.status": ["tersedia"] * 6 + ["rusak", "TERSEDIA"],
    "peminjaman.status": ["dikembalikan"] * 5 + ["terlambat", "hilang", "?"],
    "denda.status": ["berhasil"] * 3 + ["tertunda", "Berhasil"],
    "metode": ["tunai", "kartu_debit", "transfer_bank", "dompet_digital", "cek"],
    "rekening.status": ["AKTIF"] * 6 + ["DITUTUP", "aktif"],
    "kartu.status": ["AKTIF", "AKTIF", "DIBLOKIR", "AKTIF "],
    "pinjaman.status": ["AKTIF", "LUNAS", "LUNAS", "MACET", "DIBATALKAN"],
    "pengajuan_pinjaman.status": ["DISETUJUI"] * 6 + ["DITOLAK", "disetujui"],
    "nama_dokumen": ["KTP", "KTP", "ktp", "NPWP"],
    "status_verifikasi": ["VALID", "VALID", "MENUNGGU", "valid"],
    "jaminan.status": ["AKTIF", "AKTIF", "DILEPAS", "?"],
    "transaksi.status": _OUTCOMES,
    "ukt_status": _OUTCOMES,
    "status_login": ["BERHASIL"] * 4 + ["GAGAL", "DITOLAK", "gagal"],
    "tingkat_risiko": ["RENDAH", "SEDANG", "TINGGI", "KRITIS", "tinggi"],
    "krs.status": ["DISETUJUI"] * 6 + ["DIAJUKAN", "disetujui"],
    "produksi.status": ["SELESAI"] * 8 + ["BERJALAN", "selesai"],
    "catatan_kunjungan.status": ["SELESAI", "SELESAI", "DIPERIKSA", "DIBATALKAN", "?"],
    "o_orderstatus": ["F", "F", "F", "O", "P", "f"],
    "l_linestatus": ["F", "F", "O"],
    "l_returnflag": ["A", "N", "R"],
    "ip_address": ADDRESSES,
    **dict.fromkeys(
        ("kategori", "kategori_merchant", "p_type"), ["a", "a", "A", "a ", ""]
    ),
    **dict.fromkeys(
        ("kode_mk", "prasyarat"), [f"MK{n}" for n in range(25)] + ["mk1", ""]
    ),
    "kode_bahan": ["B1", "B2", "b1", ""],
    "kode_jenis": [1, 2, 3, 3, 3, 4, 4, 5, 6, 7, 8, 0, 99],
    "kode_channel": [1, 2, 3, 4, 4, 4, 5, 6, 7],
    "tenor": [1, 3, 7, 12, 13, 0, -2],
    "skor_kredit": [0, 300, 500, 700, 1000, 5000],
    "angkatan": [2020, 2021, 2022, 2023, *[2024] * 25, 2**31 - 1],
    "periode": [1, 2, 3, 4, 5, 7, 8, 8, 0, 9],
    "nilai_akhir": [
        Decimal(n) for n in "59.99 60 84.99 85 100 100.01 -1 1.5 97 50 75".split()
    ],
    "risk_score": [Decimal(n) for n in "0 50 100 100.01 -0.01".split()],
    "dimensi": [Decimal(n) for n in "9.4999 9.5 10 10.5 10.5001".split()],
    "berat": [Decimal(n) for n in "0.8999 0.9 1.1 1.1001".split()],
    "jumlah_baik": [
        Decimal(n) for n in "0 9 90 89.99 63999 -10 -30 999999999999.99".split()
    ],
    "jumlah_cacat": [Decimal(n) for n in "0 1 10 -1 0.01".split()],
    "suku_bunga": [Decimal(n) for n in "0 0.06 0.1275 -0.06 1.5".split()],
}
_MOSTLY_UNIQUE_COLUMNS = {"nomor_anggota", "email", "kode_eksemplar", "nomor_rekening"}
_EDGE_CASE_DOUBLES = [
    0.0,
    -0.0,
    -1.0,
    0.004,
    0.01,
    0.999,
    1e6,
    1e9,
    1e12,
    1e300,
    math.inf,
    math.nan,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every raw table, keyed by table name."""
    rng = random.Random(seed)
    return {table: _rows(rng, table) for table in RAW_SCHEMAS}


def _rows(chance: random.Random, table: str) -> list[dict]:
    schema = StructType.fromDDL(RAW_SCHEMAS[table])
    rows = [_random_record(chance, table, schema) for _ in range(ROW_COUNTS[table])]
    if table not in TABLES_WITHOUT_IDS:
        edge_case_ids = (
            [LARGEST_ID, LARGEST_ID - 1, -7] if schema[0].dataType == LongType() else []
        )
        for row, row_id in zip(rows, [*edge_case_ids, *range(1, len(rows) + 1)]):
            row[schema[0].name] = row_id
    if table in DEDUP_ID_COLUMNS or table in TABLES_WITHOUT_IDS:
        rows += chance.choices(rows, k=len(rows) // 10) + [rows[5]] * 50
    chance.shuffle(rows)
    return rows


def _random_record(chance: random.Random, parent: str, schema: StructType) -> dict:
    return {
        field.name: _random_value(chance, parent, field.name, field.dataType)
        for field in schema
    }


def _random_value(
    chance: random.Random, parent: str, name: str, kind: DataType
) -> object:
    qualified_name = f"{parent}.{name}"
    null_rate = 0.5 if name == "krs_id" else 0.07
    if not NEVER_NULL & {name, qualified_name} and chance.random() < null_rate:
        return None
    if isinstance(kind, ArrayType):
        return [
            _random_value(chance, parent, name, kind.elementType)
            for _ in range(chance.randrange(5))
        ]
    if isinstance(kind, StructType):
        return _random_record(chance, name, kind)
    if pool := VALUE_POOLS.get(qualified_name) or VALUE_POOLS.get(name):
        return chance.choice(pool)
    if name in _MOSTLY_UNIQUE_COLUMNS:
        return f"code-{chance.randrange(3000)}"
    return _GENERATORS_BY_TYPE[type(kind)](chance, name, kind)


def _random_key(chance: random.Random, name: str, kind: DataType) -> int:
    if name != "krs_id" and chance.random() < 0.02:
        return chance.choice([LARGEST_ID, -7, 0, 12345])
    return 1 if chance.random() < 1 / 3 else chance.randint(1, KEY_RANGES.get(name, 9))


def _random_timestamp(chance: random.Random, name: str, kind: DataType) -> datetime:
    if chance.random() < 0.1:
        return chance.choice(EDGE_TIMES)
    lookback_days = chance.choice([20, 180, 460])
    return datetime(2025, 3, 31) - timedelta(
        hours=6 * chance.randrange(4 * lookback_days)
    )


def _random_date(chance: random.Random, name: str, kind: DataType) -> date:
    return _random_timestamp(chance, name, kind).date()


def _random_decimal(chance: random.Random, name: str, kind: DecimalType) -> Decimal:
    if chance.random() < 0.01:
        return Decimal(10**kind.precision - 1).scaleb(-kind.scale)
    unscaled = chance.choice(
        [0, -250, 1, 100, 100, *(chance.randrange(10**5) for _ in range(6))]
    )
    return Decimal(unscaled).scaleb(-kind.scale)


def _random_double(chance: random.Random, name: str, kind: DataType) -> float:
    if chance.random() < 0.06:
        return chance.choice(_EDGE_CASE_DOUBLES)
    return chance.choice([1.0, 1.005, 2.675, 2.5, chance.randrange(100, 9000) / 100])


_GENERATORS_BY_TYPE: dict[type, Callable] = {
    LongType: _random_key,
    TimestampNTZType: _random_timestamp,
    DateType: _random_date,
    DecimalType: _random_decimal,
    DoubleType: _random_double,
    IntegerType: lambda chance, name, kind: chance.randint(1, 5),
    BooleanType: lambda chance, name, kind: chance.random() < 0.7,
    StringType: lambda chance, name, kind: chance.choice(TEXTS),
}
