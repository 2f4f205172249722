SELECT order_id, user_id, driver_id, tarif_normal, diskon, tarif_final, status
FROM ride_order
ORDER BY tarif_final DESC NULLS FIRST, order_id
LIMIT 10
