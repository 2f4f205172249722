SELECT order_id, if(promo_id IS NULL, 'without_promo', 'with_promo') AS listing,
       user_id, promo_id, tarif_normal, diskon, tarif_final, status
FROM ride_order
