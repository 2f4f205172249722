WITH held (rule, key_value) AS (
    SELECT 'transaksi.transaksi_id', transaksi_id::VARCHAR FROM transaksi
    UNION ALL SELECT 'peminjaman.peminjaman_id', peminjaman_id::VARCHAR FROM peminjaman
    UNION ALL SELECT 'anggota.nomor_anggota', nomor_anggota FROM anggota
    UNION ALL SELECT 'anggota.email', email FROM anggota
    UNION ALL SELECT 'eksemplar.kode_eksemplar', kode_eksemplar FROM eksemplar
    UNION ALL SELECT 'rekening.nomor_rekening', nomor_rekening FROM rekening
    UNION ALL SELECT 'krs.mahasiswa_id,kelas_id', mahasiswa_id || ',' || kelas_id FROM krs
)
SELECT rule, key_value, count(*) AS row_count
FROM held
WHERE key_value IS NOT NULL
GROUP BY rule, key_value
HAVING row_count > 1
