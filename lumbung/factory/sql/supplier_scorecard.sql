WITH priced AS (
    SELECT l_suppkey, date_trunc('month', o_orderdate) AS month,
           try_cast(l_quantity::VARCHAR AS DECIMAL(18, 2)) AS quantity,
           try_cast(l_extendedprice::VARCHAR AS DECIMAL(18, 2)) AS price,
           l_linestatus = 'F' AS received, l_returnflag = 'R' AS returned,
           l_shipdate::DATE - o_orderdate::DATE AS days
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
), lines AS (
    SELECT *, month = min(month) OVER own AS is_first, month = max(month) OVER own AS is_last
    FROM priced
    WHERE days IS NOT NULL AND quantity BETWEEN 0.01 AND 1e12 AND price BETWEEN 0.01 AND 1e12
    WINDOW own AS (PARTITION BY l_suppkey)
), scores AS (
    SELECT s_suppkey, n_name,
           (100 * sum(if(received, quantity, 0)))::DOUBLE / (100 * sum(quantity))::DOUBLE
               AS fill_rate,
           (100 * sum(if(received AND returned, quantity, 0)))::DOUBLE
               / (100 * sum(quantity) FILTER (received))::DOUBLE AS damage_rate,
           (sum(price) FILTER (is_last)::DOUBLE / sum(quantity) FILTER (is_last))
               / (sum(price) FILTER (is_first)::DOUBLE / sum(quantity) FILTER (is_first))
               AS price_drift,
           avg(days) FILTER (received) AS lead_days
    FROM lines
    JOIN supplier ON s_suppkey = l_suppkey
    JOIN nation ON n_nationkey = s_nationkey
    GROUP BY ALL
)
SELECT *,
       dense_rank() OVER (
           PARTITION BY n_name
           ORDER BY fill_rate DESC, damage_rate NULLS LAST, price_drift, lead_days NULLS LAST
       )::INTEGER AS supplier_rank
FROM scores
