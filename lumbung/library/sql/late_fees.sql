SELECT peminjaman_id,
       coalesce(tanggal_jatuh_tempo, tanggal_pinjam + INTERVAL 14 DAY) AS due,
       greatest(date_diff('day', due::DATE, tanggal_kembali::DATE), 0)::INTEGER AS days_late,
       if(days_late > 0, 'terlambat', 'dikembalikan') AS status,
       if(days_late > 0, days_late * 1.75 + coalesce(biaya_tambahan, 0), NULL)::DECIMAL(14, 2)
           AS jumlah,
       if(days_late > 0, tanggal_kembali + INTERVAL 1 DAY, NULL) AS tanggal_bayar
FROM (SELECT DISTINCT * FROM peminjaman)
JOIN eksemplar USING (eksemplar_id)
WHERE tanggal_pinjam IS NOT NULL AND tanggal_kembali IS NOT NULL
