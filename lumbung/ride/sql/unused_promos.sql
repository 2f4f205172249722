SELECT *
FROM promo
WHERE NOT EXISTS (FROM ride_order trip WHERE trip.promo_id = promo.promo_id)
   OR EXISTS (FROM ride_order trip WHERE trip.promo_id = promo.promo_id AND status IS NULL)
ORDER BY promo_id
