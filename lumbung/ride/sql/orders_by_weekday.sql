SELECT isodow(waktu_order)::INTEGER AS hari_iso, count(*) AS total_order
FROM ride_order
GROUP BY ALL
ORDER BY hari_iso NULLS LAST
