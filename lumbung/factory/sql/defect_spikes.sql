WITH totals AS (
    SELECT pabrik_id, date_trunc('month', tanggal_selesai)::DATE AS bulan,
           sum(jumlah_baik + jumlah_cacat) AS made, sum(jumlah_cacat) AS bad
    FROM produksi
    WHERE status = 'SELESAI' AND jumlah_baik IS NOT NULL AND jumlah_cacat IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT pabrik_id,
           unnest(range(DATE '2024-01-01', DATE '2025-04-01', INTERVAL 1 MONTH))::DATE AS bulan
    FROM (SELECT DISTINCT pabrik_id FROM produksi WHERE pabrik_id IS NOT NULL)
), rates AS (
    SELECT pabrik_id, bulan, coalesce(made, 0) AS produced, coalesce(bad, 0) AS defects,
           bad::DOUBLE / nullif(made, 0)::DOUBLE AS defect_rate
    FROM calendar LEFT JOIN totals USING (pabrik_id, bulan)
)
SELECT *,
       avg(defect_rate) OVER (
           PARTITION BY pabrik_id ORDER BY bulan ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
       ) AS baseline,
       (defect_rate - 2 * baseline > 1e-14 * abs(defect_rate)) IS TRUE AS is_spike
FROM rates
