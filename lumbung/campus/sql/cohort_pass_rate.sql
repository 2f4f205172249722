WITH students AS (
    SELECT *, unnest([1, 2, 3]) AS term_no
    FROM (SELECT mahasiswa_id, min(angkatan) AS angkatan FROM krs GROUP BY 1)
    WHERE mahasiswa_id IS NOT NULL
), classes AS (
    SELECT mahasiswa_id, periode, kelas_id,
           arg_min(nilai_akhir, baris_id) FILTER (nilai_akhir IS NOT NULL) AS grade
    FROM krs
    WHERE status = 'DISETUJUI' AND kelas_id IS NOT NULL
    GROUP BY ALL
), worst AS (
    SELECT mahasiswa_id, periode, min(coalesce(grade, 0)) AS grade FROM classes GROUP BY ALL
)
SELECT angkatan, term_no, count(*) AS cohort_size, count(*) FILTER (grade >= 60) AS passed,
       ((20000 * passed + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5, 2) AS pass_pct
FROM (SELECT *, (angkatan::BIGINT - 2021) * 2 + term_no AS periode FROM students)
LEFT JOIN worst USING (mahasiswa_id, periode)
WHERE periode BETWEEN 1 AND 8
GROUP BY angkatan, term_no
