WITH lines AS (
    FROM (SELECT produksi_id, pabrik_id, target_jumlah, unnest(bom, recursive := true)
          FROM produksi)
    WHERE aktif AND target_jumlah > 0
    QUALIFY bom_id = min(bom_id) OVER (PARTITION BY produksi_id)
)
SELECT produksi_id, kode_bahan, bom_id, pabrik_id,
       round(sum(jumlah) * min(target_jumlah), 4)::DECIMAL(30, 4) AS jumlah_rencana
FROM lines
WHERE kode_bahan IS NOT NULL AND jumlah IS NOT NULL
GROUP BY ALL
