WITH members AS (
    SELECT DISTINCT l_orderkey AS basket, l_partkey AS item
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    WHERE o_orderstatus = 'F' AND l_partkey IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS n FROM members
)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS n_ab, a.n AS n_a, b.n AS n_b,
       n_ab / (SELECT count(DISTINCT basket) FROM members) AS support,
       n_ab / n_a AS confidence_ab, n_ab / n_b AS confidence_ba,
       n_ab * (SELECT count(DISTINCT basket) FROM members) / (n_a * n_b) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.n, b.n
HAVING n_ab >= 2
