WITH completed AS (
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey WHERE o_orderstatus = 'F'
), largest AS (
    SELECT l_suppkey, sum(l_extendedprice::VARCHAR::DECIMAL(18, 2)) AS value
    FROM completed
    WHERE l_suppkey IS NOT NULL AND l_extendedprice BETWEEN 0 AND 1e12
    GROUP BY 1 HAVING value > 0 ORDER BY value DESC, 1 LIMIT 5
)
SELECT l_partkey, sum(l_quantity::VARCHAR::DECIMAL(18, 2)) AS received_quantity
FROM completed
ANTI JOIN (SELECT l_partkey FROM lineitem JOIN largest USING (l_suppkey)) USING (l_partkey)
WHERE l_partkey IS NOT NULL AND l_linestatus = 'F' AND l_quantity BETWEEN 0 AND 1e12
GROUP BY l_partkey
HAVING received_quantity > 0
QUALIFY rank() OVER (ORDER BY received_quantity DESC) = 1
