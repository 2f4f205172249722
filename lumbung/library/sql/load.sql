WITH members AS (
    SELECT anggota_id,
           nomor_anggota IS NOT NULL AND cabang_id IS NOT NULL AND email IS NOT NULL
           AND tanggal_daftar IS NOT NULL AND aktif IS NOT NULL
           AND length(nama_depan) <= 80 AND coalesce(length(nama_belakang), 0) <= 80
           AND anggota_id = min(anggota_id) OVER (PARTITION BY nomor_anggota)
           AND anggota_id = min(anggota_id) OVER (PARTITION BY email) AS ok
    FROM anggota
), copies AS (
    SELECT eksemplar_id,
           kode_eksemplar IS NOT NULL AND cabang_id IS NOT NULL AND tanggal_perolehan IS NOT NULL
           AND length(judul) <= 250
           AND status IN ('tersedia', 'dipinjam', 'rusak', 'hilang', 'perawatan')
           AND eksemplar_id = min(eksemplar_id) OVER (PARTITION BY kode_eksemplar) AS ok
    FROM eksemplar
), loans AS (
    SELECT denda,
           anggota_id IN (SELECT anggota_id FROM members WHERE ok)
           AND eksemplar_id IN (SELECT eksemplar_id FROM copies WHERE ok)
           AND tanggal_pinjam IS NOT NULL
           AND status IN ('dipinjam', 'dikembalikan', 'terlambat', 'hilang')
           AND (tanggal_jatuh_tempo > tanggal_pinjam) IS NOT FALSE
           AND (tanggal_kembali >= tanggal_pinjam) IS NOT FALSE AS ok
    FROM (SELECT DISTINCT * FROM peminjaman)
), fines AS (
    SELECT ok AND denda.jumlah > 0
           AND denda.metode IN ('tunai', 'kartu_debit', 'transfer_bank', 'dompet_digital') AS ok
    FROM loans
    WHERE denda IS NOT NULL
)
SELECT 'anggota' AS objek, count(*) FILTER (ok) AS jumlah,
       count(*) FILTER (ok IS NOT TRUE) AS rejected
FROM members
UNION ALL
SELECT 'eksemplar', count(*) FILTER (ok), count(*) FILTER (ok IS NOT TRUE) FROM copies
UNION ALL
SELECT 'peminjaman', count(*) FILTER (ok), count(*) FILTER (ok IS NOT TRUE) FROM loans
UNION ALL
SELECT 'pembayaran_denda', count(*) FILTER (ok), count(*) FILTER (ok IS NOT TRUE) FROM fines
