SELECT waktu_order::DATE AS tanggal, zona_pickup_id, count(*) AS total_order,
       count(*) FILTER (status = 'selesai') AS order_selesai,
       count(*) FILTER (status = 'dibatalkan') AS order_batal,
       sum(if(status = 'selesai', coalesce(tarif_final, 0), 0)) AS gross_revenue
FROM ride_order
WHERE waktu_order IS NOT NULL
GROUP BY ALL
