SELECT order_id, user_id, driver_id, waktu_order, tarif_final, status
FROM ride_order
WHERE status = 'selesai'
ORDER BY order_id
