WITH loans AS (
    SELECT DISTINCT * FROM peminjaman
), heavy AS (
    SELECT anggota_id FROM loans WHERE anggota_id IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10
), touched AS (
    SELECT buku_id FROM loans JOIN heavy USING (anggota_id) JOIN eksemplar USING (eksemplar_id)
)
SELECT buku_id, min(judul) AS title, count(denda.jumlah) AS fines,
       sum(denda.jumlah) AS total_fine_revenue
FROM eksemplar
ANTI JOIN touched USING (buku_id)
LEFT JOIN (FROM loans WHERE denda.status = 'berhasil') USING (eksemplar_id)
GROUP BY buku_id
HAVING fines > 0
QUALIFY rank() OVER (ORDER BY total_fine_revenue DESC) = 1
