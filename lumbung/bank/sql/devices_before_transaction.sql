SELECT transaksi_id, t.nasabah_id, count(DISTINCT aktivitas_id) AS logins,
       count(DISTINCT perangkat_id) AS devices
FROM transaksi t
LEFT JOIN (FROM aktivitas_login WHERE status_login = 'BERHASIL') l
       ON l.nasabah_id = t.nasabah_id
      AND waktu_login >= tanggal_transaksi - INTERVAL 24 HOUR AND waktu_login < tanggal_transaksi
WHERE status = 'BERHASIL' AND t.nasabah_id IS NOT NULL AND tanggal_transaksi IS NOT NULL
GROUP BY ALL
