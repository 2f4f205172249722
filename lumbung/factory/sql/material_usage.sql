WITH runs AS (
    SELECT produk_id, date_trunc('month', tanggal_mulai)::DATE AS bulan,
           list_min([line.bom_id FOR line IN bom IF line.aktif]) AS bill,
           list_sum([line.jumlah FOR line IN bom IF line.aktif AND line.bom_id = bill])
               * target_jumlah AS wanted,
           list_sum([line.jumlah_aktual FOR line IN pemakaian]) AS used
    FROM produksi
    WHERE status = 'SELESAI' AND tanggal_mulai IS NOT NULL
)
SELECT produk_id, bulan, count(*) AS runs, sum(wanted)::DOUBLE AS planned, sum(used) AS actual,
       actual::DOUBLE / planned AS usage_ratio
FROM runs
WHERE wanted > 0 AND used IS NOT NULL
GROUP BY produk_id, bulan
