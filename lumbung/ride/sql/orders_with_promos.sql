SELECT order_id, kode_promo, tipe, tarif_normal, diskon, tarif_final, status
FROM ride_order
JOIN promo USING (promo_id)
ORDER BY order_id
