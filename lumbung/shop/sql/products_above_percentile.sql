WITH totals AS (
    SELECT p_type AS category, date_trunc('month', o_orderdate)::DATE AS bulan, p_partkey,
           sum(l_extendedprice::VARCHAR::DECIMAL(18, 2)) AS revenue
    FROM lineitem
    JOIN orders ON o_orderkey = l_orderkey
    JOIN part ON p_partkey = l_partkey
    WHERE o_orderstatus = 'F' AND l_extendedprice BETWEEN 0 AND 1e12 AND o_orderdate IS NOT NULL
    GROUP BY ALL
), cuts AS (
    SELECT category, bulan, list(revenue ORDER BY revenue) AS sorted, 9 * (count(*) - 1) AS tenths,
           sorted[tenths // 10 + 1] AS low,
           low + 0.1 * (tenths % 10) * (sorted[tenths // 10 + 2] - low) AS cut
    FROM totals
    GROUP BY category, bulan
    HAVING count(*) >= 5
)
SELECT totals.*, cut::DOUBLE AS p90
FROM totals
JOIN cuts ON cuts.category IS NOT DISTINCT FROM totals.category AND cuts.bulan = totals.bulan
WHERE revenue > cut
