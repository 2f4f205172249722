WITH busiest AS (
    SELECT cabang_id
    FROM peminjaman JOIN eksemplar USING (eksemplar_id)
    WHERE cabang_id IS NOT NULL
    GROUP BY 1 ORDER BY count(DISTINCT peminjaman_id) DESC, 1 LIMIT 5
)
SELECT buku_id, min(judul) AS title, count(DISTINCT peminjaman_id) AS total_borrowings
FROM eksemplar
LEFT JOIN peminjaman USING (eksemplar_id)
WHERE buku_id NOT IN (SELECT buku_id FROM eksemplar JOIN busiest USING (cabang_id))
GROUP BY buku_id
QUALIFY rank() OVER (ORDER BY total_borrowings DESC) = 1
