SELECT order_id, user_id, driver_id, waktu_order, alasan_batal, status
FROM ride_order
WHERE status = 'dibatalkan'
ORDER BY waktu_order NULLS LAST, order_id
