SELECT order_id,
       row_number() OVER (ORDER BY waktu_order DESC NULLS FIRST, order_id) AS "position",
       user_id, waktu_order, tarif_final, status
FROM ride_order
ORDER BY "position"
LIMIT 100 OFFSET 200
