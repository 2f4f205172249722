SELECT transaksi_id, nasabah_id, jumlah, count(*) OVER customer AS n,
       avg(jumlah) OVER customer AS mean_jumlah, stddev_samp(jumlah) OVER customer AS sd_jumlah
FROM (SELECT DISTINCT * FROM transaksi)
WHERE status = 'BERHASIL' AND jumlah > 0 AND nasabah_id IS NOT NULL
  AND tanggal_transaksi >= '2024-10-01' AND tanggal_transaksi < '2025-04-01'
WINDOW customer AS (PARTITION BY nasabah_id)
QUALIFY n >= 30 AND sd_jumlah > 0 AND jumlah > mean_jumlah + 2 * sd_jumlah
