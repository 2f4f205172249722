SELECT * FROM ride_order ORDER BY order_id LIMIT 10
