SELECT report, nilai, count(*) AS jumlah
FROM (
    SELECT 'user_tier' AS report, tier AS nilai FROM ride_person WHERE peran = 'user'
    UNION ALL
    SELECT 'driver_premium', is_mitra_premium::VARCHAR FROM ride_person WHERE peran = 'driver'
    UNION ALL
    SELECT 'zone_premium', is_premium::VARCHAR FROM zona
    UNION ALL
    SELECT 'promo_type', tipe FROM promo
)
GROUP BY ALL
