WITH posted AS (
    SELECT DISTINCT *
    FROM transaksi
    WHERE status = 'BERHASIL' AND tanggal_transaksi IS NOT NULL AND jumlah > 0
      AND kode_jenis BETWEEN 1 AND 8 AND rekening_id IN (SELECT rekening_id FROM rekening)
      AND (kode_jenis != 4 OR rekening_penerima_id != rekening_id
                          AND rekening_penerima_id IN (SELECT rekening_id FROM rekening))
), entries AS (
    SELECT rekening_id, kode_jenis IN (1, 5, 6) AS credit, jumlah, tanggal_transaksi FROM posted
    UNION ALL
    SELECT rekening_penerima_id, true, jumlah, tanggal_transaksi FROM posted WHERE kode_jenis = 4
)
SELECT rekening_id, count(*) AS entries, sum(if(credit, 0, jumlah)) AS total_debit,
       sum(if(credit, jumlah, 0)) AS total_kredit, max(tanggal_transaksi) AS last_time
FROM entries
GROUP BY ALL
