WITH paid AS (
    SELECT mahasiswa_id, periode, max(ukt_jumlah) AS amount
    FROM krs
    WHERE ukt_status = 'BERHASIL' AND ukt_jumlah IS NOT NULL
      AND mahasiswa_id IS NOT NULL AND periode IS NOT NULL
    GROUP BY ALL
), taken AS (
    SELECT DISTINCT mahasiswa_id, periode, kode_mk
    FROM krs
    WHERE status = 'DISETUJUI' AND kode_mk IS NOT NULL
), biggest AS (
    SELECT mahasiswa_id FROM paid GROUP BY 1 ORDER BY sum(amount) DESC, 1 LIMIT 10
)
SELECT kode_mk, count(*) AS payments, count(DISTINCT mahasiswa_id) AS students,
       sum(amount) AS revenue
FROM taken JOIN paid USING (mahasiswa_id, periode)
WHERE kode_mk NOT IN (SELECT kode_mk FROM taken JOIN biggest USING (mahasiswa_id))
GROUP BY kode_mk
QUALIFY rank() OVER (ORDER BY revenue DESC) = 1
