SELECT status, count(*) AS total_order, count(driver_id) AS jumlah_driver
FROM ride_order
GROUP BY ALL
ORDER BY total_order DESC, status NULLS FIRST
