WITH totals AS (
    SELECT l_suppkey AS s_suppkey, date_trunc('month', o_orderdate)::DATE AS bulan,
           sum(l_extendedprice::VARCHAR::DECIMAL(18, 2)) AS total
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    WHERE o_orderstatus = 'F' AND l_extendedprice BETWEEN 0 AND 1e12
    GROUP BY ALL
), calendar AS (
    SELECT s_suppkey, back,
           ((SELECT date_trunc('month', max(o_orderdate)) FROM orders) - to_months(back))::DATE
               AS bulan
    FROM (SELECT s_suppkey, unnest(range(14)) AS back FROM supplier)
    WHERE s_suppkey IS NOT NULL
), trend AS (
    SELECT s_suppkey, bulan, back, (100 * coalesce(total, 0))::HUGEINT AS now,
           lag(now) OVER months AS was, sum(now) OVER (months ROWS 2 PRECEDING) AS recent
    FROM calendar LEFT JOIN totals USING (s_suppkey, bulan)
    WINDOW months AS (PARTITION BY s_suppkey ORDER BY bulan)
)
SELECT s_suppkey, bulan, (now * 0.01)::DECIMAL(38, 2) AS revenue,
       (sign(now - was) * sign(was) * 0.01
           * ((20000 * abs(now - was) + abs(was)) // nullif(2 * abs(was), 0)))
           ::DECIMAL(38, 2) AS growth_pct,
       (sign(recent) * ((2 * abs(recent) + 3) // 6) * 0.01)::DECIMAL(38, 2) AS moving_avg
FROM trend
WHERE back < 12 AND bulan IS NOT NULL
