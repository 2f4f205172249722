SELECT * EXCLUDE (wilayah_id)
FROM zona
WHERE wilayah_id IS NOT NULL
ORDER BY zona_id
