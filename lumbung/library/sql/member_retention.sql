WITH members AS (
    SELECT anggota_id, date_trunc('month', tanggal_daftar)::DATE AS cohort_month,
           unnest([1, 2, 3]) AS month_no
    FROM anggota
    WHERE tanggal_daftar IS NOT NULL
)
SELECT cohort_month, month_no, count(DISTINCT anggota_id) AS cohort_size,
       count(DISTINCT anggota_id)
           FILTER (date_diff('month', cohort_month, tanggal_pinjam) = month_no) AS retained,
       ((20000 * retained + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5, 2)
           AS retention_pct
FROM members
LEFT JOIN peminjaman USING (anggota_id)
GROUP BY cohort_month, month_no
