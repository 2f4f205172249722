WITH approved AS (
    SELECT DISTINCT prodi_id, periode, mahasiswa_id
    FROM krs
    WHERE status = 'DISETUJUI' AND mahasiswa_id IS NOT NULL
)
SELECT now.prodi_id, now.periode, count(DISTINCT now.mahasiswa_id) AS students,
       count(DISTINCT later.mahasiswa_id) AS continued,
       ((20000 * continued + students) // (2 * students) * 0.01)::DECIMAL(5, 2) AS continuation_pct
FROM approved now
LEFT JOIN approved later
       ON later.mahasiswa_id = now.mahasiswa_id AND later.periode = now.periode::BIGINT + 1
WHERE now.prodi_id IS NOT NULL AND now.periode < (SELECT max(periode) FROM approved)
GROUP BY now.prodi_id, now.periode
