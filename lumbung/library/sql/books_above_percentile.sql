WITH counts AS (
    SELECT kategori, date_trunc('month', tanggal_pinjam)::DATE AS bulan, buku_id,
           count(DISTINCT peminjaman_id) AS loans
    FROM peminjaman
    JOIN (SELECT eksemplar_id, buku_id, unnest(kategori) AS kategori FROM eksemplar)
        USING (eksemplar_id)
    WHERE kategori IS NOT NULL AND tanggal_pinjam IS NOT NULL
    GROUP BY ALL
), cuts AS (
    SELECT kategori, bulan, list(loans ORDER BY loans) AS sorted, 9 * (count(*) - 1) AS tenths,
           sorted[tenths // 10 + 1] AS low,
           low + 0.1 * (tenths % 10) * (sorted[tenths // 10 + 2] - low) AS cut
    FROM counts
    GROUP BY kategori, bulan
    HAVING count(*) >= 5
)
SELECT counts.*, cut::DOUBLE AS p90
FROM counts JOIN cuts USING (kategori, bulan)
WHERE loans > cut
