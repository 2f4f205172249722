WITH totals AS (
    SELECT cabang_id, date_trunc('month', tanggal_transaksi)::DATE AS bulan, sum(jumlah) AS total
    FROM (SELECT DISTINCT * FROM transaksi)
    WHERE status = 'BERHASIL' AND jumlah > 0
    GROUP BY ALL
), calendar AS (
    SELECT cabang_id, back, (DATE '2025-03-01' - to_months(back))::DATE AS bulan
    FROM (SELECT DISTINCT cabang_id, unnest(range(14)) AS back FROM rekening)
    WHERE cabang_id IS NOT NULL
), trend AS (
    SELECT cabang_id, bulan, back, (100 * coalesce(total, 0))::HUGEINT AS now,
           lag(now) OVER months AS was, sum(now) OVER (months ROWS 2 PRECEDING) AS recent
    FROM calendar LEFT JOIN totals USING (cabang_id, bulan)
    WINDOW months AS (PARTITION BY cabang_id ORDER BY bulan)
)
SELECT cabang_id, bulan, (now * 0.01)::DECIMAL(38, 2) AS total_jumlah,
       (sign(now - was) * sign(was) * 0.01
           * ((20000 * abs(now - was) + abs(was)) // nullif(2 * abs(was), 0)))
           ::DECIMAL(38, 2) AS growth_pct,
       (sign(recent) * ((2 * abs(recent) + 3) // 6) * 0.01)::DECIMAL(38, 2) AS moving_avg
FROM trend
WHERE back < 12
