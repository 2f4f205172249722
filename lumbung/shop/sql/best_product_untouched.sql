WITH sales AS (
    SELECT o_custkey, l_partkey,
           if(l_extendedprice BETWEEN 0 AND 1e12, l_extendedprice, NULL)
               ::VARCHAR::DECIMAL(18, 2) AS price
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    WHERE o_orderstatus = 'F'
), biggest AS (
    SELECT o_custkey FROM sales WHERE o_custkey IS NOT NULL AND price IS NOT NULL
    GROUP BY 1 ORDER BY sum(price) DESC, 1 LIMIT 10
)
SELECT p_partkey, p_name, sum(price) AS revenue
FROM sales
ANTI JOIN (SELECT l_partkey FROM sales JOIN biggest USING (o_custkey)) USING (l_partkey)
JOIN part ON p_partkey = l_partkey
GROUP BY p_partkey, p_name
HAVING revenue IS NOT NULL
QUALIFY rank() OVER (ORDER BY revenue DESC) = 1
