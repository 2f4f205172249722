WITH approved AS (
    FROM krs WHERE status = 'DISETUJUI' AND mahasiswa_id IS NOT NULL
)
SELECT prodi_id, kode_mk, count(DISTINCT mahasiswa_id) AS students,
       dense_rank() OVER (PARTITION BY prodi_id ORDER BY students DESC)::INTEGER AS course_rank
FROM approved
WHERE periode = (SELECT max(periode) FROM approved) AND prodi_id IS NOT NULL AND kode_mk IS NOT NULL
GROUP BY prodi_id, kode_mk
QUALIFY course_rank <= 5
