SELECT mahasiswa_id, kelas_id, baris_id, tanggal_ambil, status, count(*) OVER pair AS attempts
FROM krs
WHERE mahasiswa_id IS NOT NULL AND kelas_id IS NOT NULL
WINDOW pair AS (PARTITION BY mahasiswa_id, kelas_id)
QUALIFY baris_id = min(baris_id) OVER pair
