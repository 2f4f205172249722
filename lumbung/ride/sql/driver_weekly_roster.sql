SELECT driver_id,
       ['SENIN', 'SELASA', 'RABU', 'KAMIS', 'JUMAT', 'SABTU', 'MINGGU'][isodow(waktu_order)]
           AS hari,
       (hour(waktu_order) // 4 * 14400)::INTEGER AS jam_mulai,
       ((hour(waktu_order) // 4 + 1) % 6 * 14400)::INTEGER AS jam_selesai,
       count(*) AS trips
FROM ride_order
WHERE status = 'selesai' AND driver_id IS NOT NULL AND waktu_order IS NOT NULL
GROUP BY ALL
