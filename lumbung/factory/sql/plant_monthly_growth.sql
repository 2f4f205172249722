WITH totals AS (
    SELECT pabrik_id, date_trunc('month', tanggal_selesai)::DATE AS bulan, sum(jumlah_baik) AS total
    FROM produksi
    WHERE status = 'SELESAI'
    GROUP BY ALL
), calendar AS (
    SELECT pabrik_id, back, (DATE '2025-03-01' - to_months(back))::DATE AS bulan
    FROM (SELECT DISTINCT pabrik_id, unnest(range(14)) AS back FROM produksi)
    WHERE pabrik_id IS NOT NULL
), trend AS (
    SELECT pabrik_id, bulan, back, (100 * coalesce(total, 0))::HUGEINT AS now,
           lag(now) OVER months AS was, sum(now) OVER (months ROWS 2 PRECEDING) AS recent
    FROM calendar LEFT JOIN totals USING (pabrik_id, bulan)
    WINDOW months AS (PARTITION BY pabrik_id ORDER BY bulan)
)
SELECT pabrik_id, bulan, (now * 0.01)::DECIMAL(38, 2) AS good_units,
       (sign(now - was) * sign(was) * 0.01
           * ((20000 * abs(now - was) + abs(was)) // nullif(2 * abs(was), 0)))
           ::DECIMAL(38, 2) AS growth_pct,
       (sign(recent) * ((2 * abs(recent) + 3) // 6) * 0.01)::DECIMAL(38, 2) AS moving_avg
FROM trend
WHERE back < 12
