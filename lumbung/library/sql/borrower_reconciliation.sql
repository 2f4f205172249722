WITH loans AS (
    SELECT DISTINCT peminjaman_id, anggota_id, cabang_id
    FROM peminjaman LEFT JOIN eksemplar USING (eksemplar_id)
), sides AS (
    SELECT 'anggota' AS objek, 'peminjaman' AS other, anggota_id AS row_id, cabang_id, anggota_id
    FROM anggota
    UNION ALL
    SELECT 'peminjaman', 'anggota', peminjaman_id, cabang_id, anggota_id FROM loans
)
SELECT objek, row_id, cabang_id,
       CASE WHEN NOT EXISTS (FROM sides l WHERE l.objek = r.other AND l.cabang_id = r.cabang_id)
                THEN true
            WHEN anggota_id IS NULL THEN NULL
            WHEN EXISTS (FROM sides l WHERE l.objek = r.other AND l.cabang_id = r.cabang_id
                                        AND l.anggota_id = r.anggota_id) THEN false
            WHEN EXISTS (FROM sides l WHERE l.objek = r.other AND l.cabang_id = r.cabang_id
                                        AND l.anggota_id IS NULL) THEN NULL
            ELSE true
       END AS is_absent
FROM sides r
