SELECT order_id, user_id, driver_id, jarak_km, tarif_final, status
FROM ride_order
ORDER BY jarak_km DESC NULLS FIRST, order_id
LIMIT 10
