WITH sales AS (
    SELECT l_orderkey, l_suppkey, l_partkey,
           if(l_extendedprice BETWEEN 0 AND 1e12, l_extendedprice, NULL)
               ::VARCHAR::DECIMAL(18, 2) AS price
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    WHERE o_orderstatus = 'F'
), busiest AS (
    SELECT l_suppkey FROM sales WHERE l_suppkey IS NOT NULL
    GROUP BY 1 ORDER BY count(DISTINCT l_orderkey) DESC, 1 LIMIT 5
)
SELECT p_partkey, p_name, sum(price) AS revenue
FROM sales
ANTI JOIN (SELECT l_partkey FROM lineitem JOIN busiest USING (l_suppkey)) USING (l_partkey)
JOIN part ON p_partkey = l_partkey
GROUP BY p_partkey, p_name
HAVING revenue IS NOT NULL
QUALIFY rank() OVER (ORDER BY revenue DESC) = 1
