SELECT order_id, rider.nama AS nama_user, partner.nama AS nama_driver,
       waktu_order, tarif_final, trip.status
FROM ride_order trip
JOIN ride_person rider ON rider.person_id = user_id AND rider.peran = 'user'
JOIN ride_person partner ON partner.person_id = driver_id AND partner.peran = 'driver'
ORDER BY order_id
