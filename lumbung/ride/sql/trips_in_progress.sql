SELECT order_id, user_id, driver_id, waktu_order, waktu_pickup, jarak_km, tarif_final
FROM ride_order
WHERE status = 'dalam_perjalanan'
ORDER BY waktu_order NULLS LAST, order_id
