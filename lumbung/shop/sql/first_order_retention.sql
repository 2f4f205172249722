WITH placed AS (
    SELECT o_custkey, o_orderdate,
           date_trunc('month', min(o_orderdate) OVER (PARTITION BY o_custkey))::DATE AS cohort_month
    FROM orders
    WHERE o_orderstatus = 'F' AND o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
)
SELECT cohort_month, month_no, count(DISTINCT o_custkey) AS cohort_size,
       count(DISTINCT o_custkey)
           FILTER (date_diff('month', cohort_month, o_orderdate) = month_no) AS retained,
       ((20000 * retained + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5, 2)
           AS retention_pct
FROM (SELECT *, unnest([1, 2, 3]) AS month_no FROM placed)
GROUP BY cohort_month, month_no
