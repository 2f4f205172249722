SELECT nasabah_id, time_bucket(INTERVAL 6 HOUR, waktu_login) - to_hours(back) AS window_start,
       count(DISTINCT perangkat_id) FILTER (status_login = 'BERHASIL') AS devices,
       count(DISTINCT aktivitas_id) FILTER (status_login IN ('GAGAL', 'DITOLAK')) AS failures
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM aktivitas_login)
WHERE nasabah_id IS NOT NULL AND waktu_login IS NOT NULL
GROUP BY nasabah_id, window_start
HAVING devices >= 3 OR failures >= 3
