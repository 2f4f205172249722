WITH uses AS (
    FROM (SELECT produksi_id, pabrik_id, unnest(pemakaian, recursive := true)
          FROM produksi WHERE status = 'SELESAI')
    WHERE kode_bahan IS NOT NULL AND jumlah_aktual IS NOT NULL
), lines AS (
    FROM (SELECT produksi_id, pabrik_id, target_jumlah, unnest(bom, recursive := true)
          FROM produksi SEMI JOIN uses USING (produksi_id))
    WHERE aktif AND target_jumlah > 0
    QUALIFY bom_id = min(bom_id) OVER (PARTITION BY produksi_id)
        AND kode_bahan IS NOT NULL AND jumlah IS NOT NULL
), quantities AS (
    SELECT pabrik_id, kode_bahan, round(sum(jumlah) * min(target_jumlah), 4) AS wanted, 0 AS used,
           true AS has_plan
    FROM lines
    GROUP BY produksi_id, pabrik_id, kode_bahan
    UNION ALL
    SELECT pabrik_id, kode_bahan, 0, jumlah_aktual, produksi_id IN (SELECT produksi_id FROM lines)
    FROM uses
), totals AS (
    SELECT pabrik_id, kode_bahan, sum(wanted) AS planned, sum(if(has_plan, used, 0)) AS actual,
           sum(if(has_plan, 0, used)) AS unplanned_use,
           (planned * 10000)::HUGEINT AS base, ((actual - planned) * 10000)::HUGEINT AS gap
    FROM quantities
    GROUP BY pabrik_id, kode_bahan
)
SELECT * EXCLUDE (base, gap),
       (sign(gap) * sign(base) * 0.01
           * ((20000 * abs(gap) + abs(base)) // nullif(2 * abs(base), 0)))
           ::DECIMAL(38, 2) AS variance_pct
FROM totals
