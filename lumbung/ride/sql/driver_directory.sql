WITH partners AS (
    SELECT person_id AS driver_id, nama AS nama_driver, nama_zona, nama_tipe, status,
           is_mitra_premium, zona.zona_id IS NOT NULL AS placed
    FROM ride_person
    LEFT JOIN zona ON zona.zona_id = ride_person.zona_id
    WHERE peran = 'driver'
)
SELECT 'vehicle' AS listing, * EXCLUDE (placed) FROM partners WHERE nama_tipe IS NOT NULL
UNION ALL
SELECT 'zone', * EXCLUDE (placed) FROM partners WHERE placed
UNION ALL
SELECT 'both', * EXCLUDE (placed) FROM partners WHERE placed AND nama_tipe IS NOT NULL
ORDER BY listing, driver_id
