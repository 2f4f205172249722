WITH batches AS (
    SELECT *, (100 * jumlah_cacat)::HUGEINT AS bad,
           nullif((100 * (jumlah_baik + jumlah_cacat))::HUGEINT, 0) AS made,
           10 * bad * sign(made) > abs(made) AS flawed
    FROM produksi
    WHERE status = 'SELESAI'
), results AS (
    SELECT produksi_id, flawed, 'dimensi' AS parameter, dimensi AS measured,
           dimensi < 9.5 OR dimensi > 10.5 AS fails
    FROM batches
    UNION ALL
    SELECT produksi_id, flawed, 'berat', berat, berat < 0.9 OR berat > 1.1 FROM batches
    UNION ALL
    SELECT produksi_id, flawed, 'cacat',
           sign(bad * made) * ((2000000 * abs(bad) + abs(made)) // (2 * abs(made))) * 0.0001, flawed
    FROM batches
)
SELECT produksi_id, parameter, measured::DECIMAL(24, 4) AS nilai_hasil,
       if(fails, 'GAGAL', 'LULUS') AS status, if(flawed, 'OBSERVASI', 'LULUS') AS inspection_status
FROM results
