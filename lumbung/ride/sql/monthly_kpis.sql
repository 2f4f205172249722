WITH months AS (
    SELECT date_trunc('month', waktu_order)::DATE AS bulan,
           count(*) AS n,
           count(*) FILTER (status = 'selesai') AS done,
           count(*) FILTER (status = 'dibatalkan') AS cancelled,
           sum(tarif_final) FILTER (status = 'selesai') AS earned
    FROM ride_order
    GROUP BY ALL
)
SELECT bulan, n AS total_order, done AS order_selesai, cancelled AS order_batal,
       coalesce(earned, 0) AS gross_revenue,
       ((20000 * done + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS completion_rate_pct,
       ((20000 * cancelled + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS cancellation_rate_pct
FROM months
ORDER BY bulan NULLS LAST
