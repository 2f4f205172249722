WITH paid AS (
    SELECT mahasiswa_id, periode, max(ukt_jumlah) AS amount
    FROM krs
    WHERE ukt_status = 'BERHASIL' AND ukt_jumlah IS NOT NULL
    GROUP BY ALL
)
SELECT kode_mk, count(*) AS payments, count(DISTINCT mahasiswa_id) AS students,
       sum(amount) AS revenue
FROM (SELECT DISTINCT mahasiswa_id, periode, kode_mk FROM krs WHERE status = 'DISETUJUI')
JOIN paid USING (mahasiswa_id, periode)
WHERE kode_mk IS NOT NULL
GROUP BY ALL
