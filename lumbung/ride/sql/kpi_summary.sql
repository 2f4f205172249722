WITH totals AS (
    SELECT count(*) AS n,
           count(*) FILTER (status = 'selesai') AS done,
           count(*) FILTER (status = 'dibatalkan') AS cancelled,
           count(*) FILTER (status = 'dalam_perjalanan') AS moving,
           sum(tarif_final) FILTER (status = 'selesai') AS earned,
           count(tarif_final) FILTER (status = 'selesai') AS priced,
           sum(tarif_final) AS total_revenue, avg(tarif_final) AS avg_tarif_all,
           min(tarif_final) AS min_tarif_final, max(tarif_final) AS max_tarif_final,
           min(jarak_km) AS min_jarak_km, max(jarak_km) AS max_jarak_km
    FROM ride_order
)
SELECT n AS total_order, done AS order_selesai, cancelled AS order_batal,
       moving AS order_dalam_perjalanan,
       ((20000 * done + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2) AS completion_rate_pct,
       ((20000 * cancelled + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2) AS cancellation_rate_pct,
       coalesce(earned, 0) AS gross_revenue,
       (sign(earned) * (((200 * abs(earned))::HUGEINT + priced) // nullif(2 * priced, 0)) * 0.01)
           ::DECIMAL(18, 2) AS avg_tarif_final,
       * EXCLUDE (n, done, cancelled, moving, earned, priced)
FROM totals
