WITH loans AS (
    SELECT cabang_id, date_trunc('month', tanggal_pinjam)::DATE AS bulan, denda,
           (cabang_id = 8 AND bulan = '2024-09-01' OR cabang_id = 7 AND bulan = '2024-06-01')
               IS TRUE AS purged
    FROM (SELECT DISTINCT * FROM peminjaman)
    LEFT JOIN eksemplar USING (eksemplar_id)
)
SELECT cabang_id, bulan,
       count(*) FILTER (purged) AS loans_deleted, count(denda) FILTER (purged) AS fines_deleted,
       count(*) FILTER (NOT purged) AS loans_left, count(denda) FILTER (NOT purged) AS fines_left
FROM loans
GROUP BY ALL
