WITH candidates AS (
    SELECT *, row_number() OVER (PARTITION BY cabang_id ORDER BY rekening_id) - 1 AS skipped
    FROM rekening
    WHERE status = 'AKTIF'
), tried AS (
    SELECT DISTINCT transaksi_id,
           (SELECT min(c.rekening_id) FROM candidates c
            WHERE c.cabang_id = t.cabang_id AND c.nasabah_id = t.nasabah_id) AS owned,
           (SELECT min(c.rekening_id) FROM candidates c
            WHERE c.cabang_id = t.cabang_id AND skipped = (transaksi_id % 80 + 80) % 80) AS other
    FROM transaksi t
    WHERE rekening_id IS NULL AND kode_channel = 4 AND kode_jenis IN (1, 2)
)
SELECT transaksi_id, coalesce(owned, other) AS rekening_id,
       CASE WHEN owned IS NOT NULL THEN 'owner' WHEN other IS NOT NULL THEN 'fallback' ELSE 'none'
       END AS resolved_by
FROM tried
