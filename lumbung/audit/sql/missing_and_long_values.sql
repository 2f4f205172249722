WITH counts (table_name, column_name, rule, checked, violations) AS (
    SELECT 'transaksi', unnest(['tanggal_transaksi', 'jumlah', 'status']), 'not_null', count(*),
           count(*) - unnest([count(tanggal_transaksi), count(jumlah), count(status)])
    FROM transaksi
    UNION ALL
    SELECT 'peminjaman', unnest(['tanggal_pinjam', 'eksemplar_id', 'anggota_id']), 'not_null',
           count(*),
           count(*) - unnest([count(tanggal_pinjam), count(eksemplar_id), count(anggota_id)])
    FROM peminjaman
    UNION ALL
    SELECT 'anggota', unnest(['nama_depan', 'email']), 'not_null', count(*),
           count(*) - unnest([count(nama_depan), count(email)])
    FROM anggota
    UNION ALL
    SELECT 'eksemplar', 'cabang_id', 'not_null', count(*), count(*) - count(cabang_id)
    FROM eksemplar
    UNION ALL
    SELECT 'transaksi', 'keterangan', 'max_length', count(*),
           count(*) FILTER (length(keterangan) > 250)
    FROM transaksi
    UNION ALL
    SELECT 'eksemplar', 'judul', 'max_length', count(*), count(*) FILTER (length(judul) > 250)
    FROM eksemplar
    UNION ALL
    SELECT 'anggota', unnest(['nama_depan', 'nama_belakang', 'email']), 'max_length', count(*),
           unnest([count(*) FILTER (length(nama_depan) > 80),
                   count(*) FILTER (length(nama_belakang) > 80),
                   count(*) FILTER (length(email) > 150)])
    FROM anggota
)
SELECT * FROM counts
