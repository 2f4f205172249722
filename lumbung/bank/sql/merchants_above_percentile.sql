WITH totals AS (
    SELECT kategori_merchant, date_trunc('month', tanggal_transaksi)::DATE AS bulan, merchant_id,
           sum(jumlah) AS total_jumlah
    FROM (SELECT DISTINCT * FROM transaksi)
    WHERE kode_jenis = 3 AND status = 'BERHASIL' AND jumlah > 0 AND merchant_id IS NOT NULL
      AND kategori_merchant IS NOT NULL AND tanggal_transaksi IS NOT NULL
    GROUP BY ALL
), cuts AS (
    SELECT kategori_merchant, bulan, list(total_jumlah ORDER BY total_jumlah) AS sorted,
           9 * (count(*) - 1) AS tenths, sorted[tenths // 10 + 1] AS low,
           low + 0.1 * (tenths % 10) * (sorted[tenths // 10 + 2] - low) AS cut
    FROM totals
    GROUP BY kategori_merchant, bulan
    HAVING count(*) >= 5
)
SELECT totals.*, cut::DOUBLE AS p90,
       percent_rank() OVER (PARTITION BY kategori_merchant, bulan ORDER BY total_jumlah)
           AS relative_rank
FROM totals JOIN cuts USING (kategori_merchant, bulan)
QUALIFY total_jumlah > cut
