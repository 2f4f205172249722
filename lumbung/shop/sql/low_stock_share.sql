WITH current AS (
    FROM stok
    WHERE produk_id IS NOT NULL AND gudang_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gudang_id, produk_id
                               ORDER BY last_update DESC NULLS LAST, stok_id DESC) = 1
), warehouses AS (
    SELECT gudang_id, count(*) AS products, count(*) FILTER (jumlah < stok_minimum) AS low_products,
           (0.01 * ((20000 * low_products + products) // (2 * products)))::DECIMAL(5, 2) AS low_pct
    FROM current
    GROUP BY gudang_id
)
SELECT *, dense_rank() OVER (ORDER BY low_pct DESC)::INTEGER AS share_rank
FROM warehouses
