"""Declared schemas of the raw tables.

The first column of each table is its key, except in ``lineitem`` and ``pengajuan_pinjaman``.
No other constraints are assumed: any other column may be null, and foreign keys may be orphaned.
"""

RAW_SCHEMAS = {
    # Ride-hailing: zones, promotions, riders and drivers, and orders.
    "zona": """
        zona_id bigint, nama_zona string, wilayah_id bigint, nama_wilayah string,
        provinsi string, is_premium boolean""",
    "promo": "promo_id bigint, kode_promo string, tipe string, kuota int",
    "ride_person": """
        person_id bigint, peran string, nama string, zona_id bigint, tanggal_daftar date,
        tier string, status string, is_mitra_premium boolean, nama_tipe string, atasan_id bigint,
        insentif array<struct<tipe_insentif string, jumlah decimal(18,2)>>""",
    "ride_order": """
        order_id bigint, user_id bigint, driver_id bigint, promo_id bigint, zona_pickup_id bigint,
        zona_dropoff_id bigint, waktu_order timestamp_ntz, waktu_pickup timestamp_ntz,
        jarak_km decimal(10,2), tarif_normal decimal(18,2), diskon decimal(18,2),
        tarif_final decimal(18,2), status string, alasan_batal string""",
    # Library: members, book copies, and loans with their fine.
    "anggota": """
        anggota_id bigint, nomor_anggota string, cabang_id bigint, nama_depan string,
        nama_belakang string, email string, tanggal_daftar date, aktif boolean""",
    "eksemplar": """
        eksemplar_id bigint, kode_eksemplar string, buku_id bigint, judul string,
        kategori array<string>, cabang_id bigint, tanggal_perolehan date, status string,
        biaya_tambahan decimal(12,2)""",
    "peminjaman": """
        peminjaman_id bigint, tanggal_pinjam timestamp_ntz, tanggal_jatuh_tempo timestamp_ntz,
        eksemplar_id bigint, anggota_id bigint, tanggal_kembali timestamp_ntz, status string,
        denda struct<jumlah decimal(12,2), tanggal_bayar timestamp_ntz, metode string,
                     status string>""",
    # Bank: accounts with their cards and loans, posting requests, and login attempts.
    "rekening": """
        rekening_id bigint, nomor_rekening string, nasabah_id bigint, cabang_id bigint,
        tanggal_buka date, saldo decimal(20,2), status string,
        kartu array<struct<kartu_id bigint, tanggal_terbit date, tanggal_kedaluwarsa date,
                           status string>>,
        pinjaman array<struct<pinjaman_id bigint, jumlah_pinjaman decimal(20,2),
                              suku_bunga decimal(8,4), tenor int, tanggal_pencairan timestamp_ntz,
                              status string, skor_kredit int, pendapatan_bulanan decimal(20,2),
                              rasio_utang decimal(8,4)>>""",
    "transaksi": """
        transaksi_id bigint, nasabah_id bigint, rekening_id bigint, cabang_id bigint,
        kode_jenis int, kode_channel int, tanggal_transaksi timestamp_ntz, jumlah decimal(20,2),
        status string, keterangan string, rekening_penerima_id bigint, merchant_id bigint,
        kategori_merchant string,
        fraud_alert array<struct<tingkat_risiko string, tanggal_alert timestamp_ntz,
                                 risk_score decimal(8,2), status string>>""",
    "aktivitas_login": """
        aktivitas_id bigint, nasabah_id bigint, perangkat_id bigint, waktu_login timestamp_ntz,
        ip_address string, status_login string""",
    # University: enrolments and enrolment requests, with grade and tuition.
    "krs": """
        baris_id bigint, krs_id bigint, mahasiswa_id bigint, kelas_id bigint,
        tanggal_ambil timestamp_ntz, status string, nilai_akhir decimal(5,2), angkatan int,
        prodi_id bigint, periode int, kode_mk string, prasyarat array<string>,
        ukt_jumlah decimal(16,2), ukt_status string""",
    # Manufacturer: production runs with their output, bills of materials and usage.
    "produksi": """
        produksi_id bigint, produk_id bigint, kategori string, pabrik_id bigint,
        tanggal_mulai timestamp_ntz, tanggal_selesai timestamp_ntz, target_jumlah decimal(14,2),
        status string, jumlah_baik decimal(14,2), jumlah_cacat decimal(14,2),
        dimensi decimal(14,4), berat decimal(14,4),
        bom array<struct<bom_id bigint, aktif boolean, kode_bahan string, jumlah decimal(14,4)>>,
        pemakaian array<struct<kode_bahan string, jumlah_aktual decimal(16,4)>>""",
    # Shop and purchasing: orders, line items, products, customers, suppliers and countries.
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,
        l_quantity double, l_extendedprice double, l_discount double, l_tax double,
        l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz""",
    "part": """
        p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,
        p_retailprice double""",
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string""",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    # Clinic: patients, staff, doctors with their branches, drugs, and one wide record per visit.
    "pasien": "pasien_id bigint, nama string",
    "petugas": "petugas_id bigint, nama string, cabang_id bigint",
    "dokter": "dokter_id bigint, nama string, spesialisasi string, cabang_praktik array<bigint>",
    "obat": "obat_id bigint, nama_obat string, kategori string, harga decimal(18,2)",
    "catatan_kunjungan": """
        catatan_id bigint, pasien_id bigint, cabang_id bigint, tanggal_kunjungan timestamp_ntz,
        status string, dokter_id bigint, obat_id bigint, jumlah_bayar decimal(18,2)""",
    # Bank: loan applications with their product, documents and collateral.
    "pengajuan_pinjaman": """
        pengajuan_id bigint, pinjaman_id bigint, produk_pinjaman_id bigint, nama_produk string,
        status string,
        dokumen array<struct<nama_dokumen string, nomor_dokumen string, status_verifikasi string>>,
        jaminan array<struct<nama_jenis string, nilai_taksiran decimal(20,2), status string>>""",
    # Shop: stock counts per product and warehouse.
    "stok": """
        stok_id bigint, produk_id bigint, gudang_id bigint, jumlah int, stok_minimum int,
        last_update timestamp_ntz""",
}

# Deduplication key of each table with at-least-once delivery.
DEDUP_ID_COLUMNS = {
    "peminjaman": "peminjaman_id",
    "transaksi": "transaksi_id",
    "aktivitas_login": "aktivitas_id",
}

# Event time column that reports use for each fact table.
EVENT_TIME_COLUMNS = {
    "peminjaman": "tanggal_pinjam",
    "transaksi": "tanggal_transaksi",
    "aktivitas_login": "waktu_login",
    "produksi": "tanggal_selesai",
    "orders": "o_orderdate",
    "catatan_kunjungan": "tanggal_kunjungan",
}

# Tables whose rows take their event time from the parent fact table.
DETAIL_TABLES = ("lineitem",)
