SELECT p_partkey, p_type AS category, p_name, count(*) AS lines,
       sum(l_extendedprice::VARCHAR::DECIMAL(18, 2)) AS revenue,
       dense_rank() OVER (PARTITION BY p_type ORDER BY revenue DESC)::INTEGER AS revenue_rank
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
JOIN part ON p_partkey = l_partkey
WHERE o_orderstatus = 'F' AND l_extendedprice BETWEEN 0 AND 1e12
  AND o_orderdate >= (SELECT max(o_orderdate)::DATE - INTERVAL 12 MONTH FROM orders)
GROUP BY p_partkey, p_type, p_name
QUALIFY revenue_rank <= 5
