SELECT hour(waktu_order)::INTEGER AS jam, count(*) AS total_order
FROM ride_order
GROUP BY ALL
ORDER BY jam NULLS LAST
