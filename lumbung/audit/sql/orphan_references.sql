WITH children (rule, parent, id) AS (
    SELECT 'ride_order.user_id', 'person', user_id FROM ride_order
    UNION ALL SELECT 'ride_order.driver_id', 'person', driver_id FROM ride_order
    UNION ALL SELECT 'ride_person.atasan_id', 'person', atasan_id FROM ride_person
    UNION ALL SELECT 'ride_order.zona_pickup_id', 'zone', zona_pickup_id FROM ride_order
    UNION ALL SELECT 'ride_order.zona_dropoff_id', 'zone', zona_dropoff_id FROM ride_order
    UNION ALL SELECT 'ride_order.promo_id', 'promo', promo_id FROM ride_order
    UNION ALL SELECT 'peminjaman.anggota_id', 'member', anggota_id FROM peminjaman
    UNION ALL SELECT 'peminjaman.eksemplar_id', 'copy', eksemplar_id FROM peminjaman
    UNION ALL SELECT 'transaksi.rekening_id', 'account', rekening_id FROM transaksi
    UNION ALL SELECT 'transaksi.rekening_penerima_id', 'account', rekening_penerima_id
              FROM transaksi
), parents (parent, id) AS (
    SELECT 'person', person_id FROM ride_person
    UNION ALL SELECT 'zone', zona_id FROM zona
    UNION ALL SELECT 'promo', promo_id FROM promo
    UNION ALL SELECT 'member', anggota_id FROM anggota
    UNION ALL SELECT 'copy', eksemplar_id FROM eksemplar
    UNION ALL SELECT 'account', rekening_id FROM rekening
)
SELECT rule, id AS missing_id, count(*) AS row_count
FROM children ANTI JOIN parents USING (parent, id)
WHERE id IS NOT NULL
GROUP BY ALL
