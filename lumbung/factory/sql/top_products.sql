SELECT pabrik_id, produk_id, count(*) AS runs, sum(jumlah_baik) AS good_units,
       dense_rank() OVER (PARTITION BY pabrik_id ORDER BY good_units DESC)::INTEGER AS output_rank
FROM produksi
WHERE status = 'SELESAI' AND tanggal_selesai >= '2024-03-08'
  AND pabrik_id IS NOT NULL AND jumlah_baik IS NOT NULL
GROUP BY pabrik_id, produk_id
QUALIFY output_rank <= 5
