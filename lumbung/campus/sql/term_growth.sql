WITH counts AS (
    SELECT prodi_id, periode, count(DISTINCT (mahasiswa_id, kelas_id)) AS pairs
    FROM krs
    WHERE status = 'DISETUJUI' AND mahasiswa_id IS NOT NULL AND kelas_id IS NOT NULL
    GROUP BY ALL
), filled AS (
    SELECT prodi_id, periode, coalesce(pairs, 0) AS n
    FROM (SELECT DISTINCT prodi_id, unnest(range(1, 9))::INTEGER AS periode FROM krs)
    LEFT JOIN counts USING (prodi_id, periode)
    WHERE prodi_id IS NOT NULL
), trend AS (
    SELECT *, lag(n) OVER terms AS was, sum(n) OVER (terms ROWS 2 PRECEDING) AS recent,
           least(periode, 3) AS span
    FROM filled
    WINDOW terms AS (PARTITION BY prodi_id ORDER BY periode)
)
SELECT prodi_id, periode, n AS enrolments,
       (sign(n - was) * ((20000 * abs(n - was) + was) // nullif(2 * was, 0)) * 0.01)
           ::DECIMAL(20, 2) AS growth_pct,
       ((200 * recent + span) // (2 * span) * 0.01)::DECIMAL(20, 2) AS moving_avg
FROM trend
