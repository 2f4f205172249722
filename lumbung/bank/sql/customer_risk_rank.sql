WITH recent AS (
    SELECT *, jumlah > avg(jumlah) OVER customer + 2 * nullif(stddev_samp(jumlah) OVER customer, 0)
               AS unusual
    FROM (SELECT DISTINCT * FROM transaksi)
    WHERE status = 'BERHASIL' AND jumlah > 0
      AND tanggal_transaksi >= '2024-10-01' AND tanggal_transaksi < '2025-04-01'
    WINDOW customer AS (PARTITION BY nasabah_id)
), devices AS (
    SELECT transaksi_id, count(DISTINCT perangkat_id) AS devices
    FROM recent JOIN aktivitas_login USING (nasabah_id)
    WHERE status_login = 'BERHASIL'
      AND waktu_login >= tanggal_transaksi - INTERVAL 24 HOUR AND waktu_login < tanggal_transaksi
    GROUP BY ALL
), homes AS (
    SELECT nasabah_id, arg_min(cabang_id, rekening_id) AS home
    FROM rekening
    WHERE cabang_id IS NOT NULL
    GROUP BY ALL
), signs AS (
    SELECT nasabah_id, home AS cabang_id, count(*) FILTER (unusual) AS anomalies,
           count(*) FILTER (devices >= 2) AS device_changes,
           coalesce(
               sum(len([a FOR a IN fraud_alert IF a.tingkat_risiko IN ('TINGGI', 'KRITIS')])), 0
           )::BIGINT AS high_alerts
    FROM recent JOIN homes USING (nasabah_id) LEFT JOIN devices USING (transaksi_id)
    GROUP BY nasabah_id, home
    HAVING count(*) >= 30
)
SELECT *, anomalies + device_changes + high_alerts AS total_score,
       dense_rank() OVER (PARTITION BY cabang_id ORDER BY total_score DESC)::INTEGER AS risk_rank
FROM signs
