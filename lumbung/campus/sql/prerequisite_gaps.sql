WITH links AS (
    SELECT DISTINCT kode_mk, unnest(prasyarat) AS needed FROM krs
), taken AS (
    SELECT DISTINCT mahasiswa_id, periode, kode_mk
    FROM krs
    WHERE status = 'DISETUJUI' AND mahasiswa_id IS NOT NULL AND periode IS NOT NULL
), grades AS (
    FROM krs
    WHERE status = 'DISETUJUI' AND kelas_id IS NOT NULL AND nilai_akhir IS NOT NULL
    QUALIFY baris_id = min(baris_id) OVER (PARTITION BY mahasiswa_id, kelas_id)
)
SELECT taken.*, needed AS prasyarat, min(passed.periode) AS passed_in
FROM taken
JOIN links USING (kode_mk)
LEFT JOIN (FROM grades WHERE nilai_akhir >= 60) passed
       ON passed.mahasiswa_id = taken.mahasiswa_id AND passed.kode_mk = needed
WHERE needed IS NOT NULL
GROUP BY taken.mahasiswa_id, taken.periode, taken.kode_mk, needed
HAVING (passed_in < taken.periode) IS NOT TRUE
