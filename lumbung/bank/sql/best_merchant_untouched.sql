WITH moved AS (
    SELECT DISTINCT * FROM transaksi WHERE status = 'BERHASIL' AND jumlah > 0
), biggest AS (
    SELECT nasabah_id FROM moved WHERE nasabah_id IS NOT NULL
    GROUP BY 1 ORDER BY sum(jumlah) DESC, 1 LIMIT 10
), by_card AS (
    FROM moved WHERE kode_jenis = 3 AND merchant_id IS NOT NULL
)
SELECT merchant_id, count(*) AS payments, sum(jumlah) AS total_jumlah
FROM by_card
WHERE merchant_id NOT IN (SELECT merchant_id FROM by_card JOIN biggest USING (nasabah_id))
GROUP BY merchant_id
QUALIFY rank() OVER (ORDER BY total_jumlah DESC) = 1
