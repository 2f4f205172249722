SELECT buku_id, min(judul) AS title, count(peminjaman_id) AS total_borrowings,
       sum(denda.jumlah) AS total_fine_revenue, max(tanggal_pinjam) AS last_borrowed
FROM eksemplar
LEFT JOIN (SELECT DISTINCT * FROM peminjaman) USING (eksemplar_id)
GROUP BY ALL
