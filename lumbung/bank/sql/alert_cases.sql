WITH listed AS (
    SELECT transaksi_id, nasabah_id, generate_subscripts(fraud_alert, 1) AS place,
           unnest(fraud_alert, recursive := true)
    FROM transaksi
), kept AS (
    SELECT DISTINCT ON (transaksi_id, tingkat_risiko) *
    FROM listed
    WHERE nasabah_id IS NOT NULL AND tanggal_alert IS NOT NULL AND risk_score BETWEEN 0 AND 100
      AND tingkat_risiko IN ('RENDAH', 'SEDANG', 'TINGGI', 'KRITIS')
    ORDER BY transaksi_id, tingkat_risiko, place
)
SELECT transaksi_id, tingkat_risiko, row_number() OVER (ORDER BY transaksi_id, place) AS alert_id,
       nasabah_id, tanggal_alert, risk_score,
       CASE tingkat_risiko
           WHEN 'KRITIS' THEN 'TRANSAKSI_DIBLOKIR'
           WHEN 'TINGGI' THEN 'PERLU_INVESTIGASI'
           ELSE 'TRANSAKSI_VALID'
       END AS hasil,
       tanggal_alert + to_hours(if(hasil = 'TRANSAKSI_VALID', 3, 2)) AS tanggal_penanganan
FROM kept
