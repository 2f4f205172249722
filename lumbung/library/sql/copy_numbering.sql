SELECT eksemplar_id,
       row_number() OVER (ORDER BY buku_id, cabang_id NULLS LAST, eksemplar_id) AS nomor,
       row_number() OVER (PARTITION BY buku_id, cabang_id ORDER BY eksemplar_id) AS copy_no,
       format('EKS-{}-{}-{}', lpad(buku_id::VARCHAR, 3, '0'), cabang_id, copy_no) AS label,
       format('R-{:02d}', shelf + 1) AS kode_rak,
       chr(ascii('A') + shelf) AS gedung
FROM (SELECT *, ((buku_id % 20 + 39) % 20)::INTEGER AS shelf FROM eksemplar)
