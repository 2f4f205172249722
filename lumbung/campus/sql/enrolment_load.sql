WITH winners AS (
    SELECT *, krs_id IS NULL AS is_new
    FROM krs
    WHERE mahasiswa_id IS NOT NULL AND kelas_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mahasiswa_id, kelas_id ORDER BY is_new, baris_id) = 1
)
SELECT mahasiswa_id, kelas_id,
       coalesce(krs_id, (SELECT coalesce(max(krs_id), 0) FROM krs)
                        + row_number() OVER (PARTITION BY is_new ORDER BY baris_id)) AS krs_id,
       baris_id, tanggal_ambil, status, is_new
FROM winners
