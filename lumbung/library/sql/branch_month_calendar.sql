WITH counts AS (
    SELECT cabang_id, date_trunc('month', tanggal_pinjam)::DATE AS bulan,
           count(DISTINCT peminjaman_id) AS n
    FROM peminjaman JOIN eksemplar USING (eksemplar_id)
    GROUP BY ALL
), calendar AS (
    SELECT cabang_id,
           unnest(range(DATE '2024-03-01', DATE '2025-04-01', INTERVAL 1 MONTH))::DATE AS bulan
    FROM (SELECT DISTINCT cabang_id FROM eksemplar WHERE cabang_id IS NOT NULL)
), filled AS (
    SELECT cabang_id, bulan, coalesce(n, 0) AS loans,
           lag(coalesce(n, 0)) OVER (PARTITION BY cabang_id ORDER BY bulan) AS was
    FROM calendar LEFT JOIN counts USING (cabang_id, bulan)
)
SELECT cabang_id, bulan, loans, was AS previous_loans,
       (sign(loans - was) * ((20000 * abs(loans - was) + was) // nullif(2 * was, 0)) * 0.01)
           ::DECIMAL(20, 2) AS growth_pct
FROM filled
WHERE bulan >= '2024-04-01'
