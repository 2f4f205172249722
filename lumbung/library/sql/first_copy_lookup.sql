SELECT peminjaman_id, lent.buku_id, anggota.cabang_id, min(held.eksemplar_id) AS first_eksemplar_id
FROM peminjaman
JOIN anggota USING (anggota_id)
JOIN eksemplar lent USING (eksemplar_id)
JOIN eksemplar held ON held.buku_id = lent.buku_id AND held.cabang_id = anggota.cabang_id
GROUP BY ALL
