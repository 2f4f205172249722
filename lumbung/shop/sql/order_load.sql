WITH totals AS (
    SELECT l_orderkey, count(DISTINCT (l_partkey, l_suppkey)) AS line_count,
           sum(floor(l_quantity)::INTEGER * p_retailprice::VARCHAR::DECIMAL(20, 2)) AS total
    FROM lineitem JOIN part ON p_partkey = l_partkey
    WHERE l_suppkey IS NOT NULL AND l_quantity BETWEEN 1 AND 1e6
      AND p_retailprice BETWEEN 0.01 AND 1e9
    GROUP BY ALL
)
SELECT o_orderkey, row_number() OVER (ORDER BY o_orderdate, o_orderkey) AS pesanan_id,
       format('ORD-{}-{:07d}', strftime(o_orderdate, '%Y%m%d'), pesanan_id) AS nomor_pesanan,
       line_count, total, o_orderdate + INTERVAL 1 DAY AS tanggal_bayar
FROM orders JOIN totals ON l_orderkey = o_orderkey
WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
