WITH lines AS (
    SELECT o_orderkey, l_suppkey AS supplier_id, o_orderdate AS tanggal_po, l_shipdate,
           try_cast(l_quantity::VARCHAR AS DECIMAL(18, 2)) AS quantity,
           try_cast(l_extendedprice::VARCHAR AS DECIMAL(18, 2)) AS price,
           (l_linestatus = 'F') IS TRUE AS received
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    WHERE o_orderdate IS NOT NULL AND l_suppkey IS NOT NULL AND l_partkey IS NOT NULL
)
SELECT row_number() OVER (ORDER BY tanggal_po, o_orderkey, supplier_id) AS po_id,
       o_orderkey, supplier_id, tanggal_po,
       CASE count(*) FILTER (received)
           WHEN 0 THEN 'DIKIRIM' WHEN count(*) THEN 'SELESAI' ELSE 'DITERIMA_SEBAGIAN'
       END AS status,
       sum(price) AS total
FROM lines
WHERE quantity > 0 AND price > 0 AND (l_shipdate IS NOT NULL OR NOT received)
GROUP BY o_orderkey, supplier_id, tanggal_po
