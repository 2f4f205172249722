WITH students AS (
    SELECT prodi_id, mahasiswa_id,
           bool_or(status = 'DISETUJUI' AND periode = (
               SELECT max(periode) FROM krs WHERE status = 'DISETUJUI' AND mahasiswa_id IS NOT NULL
           )) AS active
    FROM krs
    WHERE prodi_id IS NOT NULL AND mahasiswa_id IS NOT NULL
    GROUP BY prodi_id, mahasiswa_id
)
SELECT prodi_id, count(*) AS students, count(*) FILTER (active) AS active_students,
       ((20000 * active_students + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS active_pct,
       dense_rank() OVER (ORDER BY active_pct DESC)::INTEGER AS share_rank
FROM students
GROUP BY prodi_id
HAVING count(*) >= 20
