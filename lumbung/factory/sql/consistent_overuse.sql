WITH runs AS (
    SELECT kategori, produk_id, date_trunc('month', tanggal_mulai) AS bulan,
           list_min([line.bom_id FOR line IN bom IF line.aktif]) AS bill,
           list_sum([line.jumlah FOR line IN bom IF line.aktif AND line.bom_id = bill])
               * target_jumlah AS wanted,
           list_sum([line.jumlah_aktual FOR line IN pemakaian]) AS used
    FROM produksi
    WHERE status = 'SELESAI' AND tanggal_mulai IS NOT NULL AND kategori IS NOT NULL
), ratios AS (
    SELECT kategori, bulan, produk_id, sum(used)::DOUBLE / sum(wanted)::DOUBLE AS ratio
    FROM runs
    WHERE wanted > 0 AND used IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, ratio - quantile_cont(ratio, 0.9) OVER peers > 1e-14 * abs(ratio) AS high
    FROM ratios
    WINDOW peers AS (PARTITION BY kategori, bulan)
    QUALIFY count(*) OVER peers >= 5
)
SELECT kategori, produk_id, count(*) FILTER (high) AS months_high, count(*) AS months_compared
FROM compared
GROUP BY kategori, produk_id
HAVING months_high >= 3
