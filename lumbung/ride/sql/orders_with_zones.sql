SELECT order_id, pickup.nama_zona AS pickup_zone, dropoff.nama_zona AS dropoff_zone,
       jarak_km, tarif_final, status
FROM ride_order
JOIN zona pickup ON pickup.zona_id = zona_pickup_id
JOIN zona dropoff ON dropoff.zona_id = zona_dropoff_id
ORDER BY order_id
