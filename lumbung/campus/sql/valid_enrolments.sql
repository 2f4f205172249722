SELECT mahasiswa_id, kelas_id, periode, baris_id, kode_mk, tanggal_ambil
FROM krs
SEMI JOIN (FROM krs WHERE ukt_status = 'BERHASIL') USING (mahasiswa_id, periode)
WHERE status = 'DISETUJUI' AND kelas_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mahasiswa_id, kelas_id, periode ORDER BY baris_id) = 1
