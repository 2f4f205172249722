WITH transfers AS (
    SELECT DISTINCT *
    FROM transaksi
    WHERE kode_jenis = 4 AND status = 'BERHASIL' AND tanggal_transaksi IS NOT NULL AND jumlah > 0
      AND rekening_id != rekening_penerima_id
      AND rekening_id IN (SELECT rekening_id FROM rekening)
      AND rekening_penerima_id IN (SELECT rekening_id FROM rekening)
), legs AS (
    SELECT transaksi_id, tanggal_transaksi, jumlah, unnest(['DEBIT', 'KREDIT']) AS arah,
           unnest([rekening_id, rekening_penerima_id]) AS rekening_id, unnest([4, 5]) AS kode_jenis
    FROM transfers
)
SELECT transaksi_id, arah, row_number() OVER (ORDER BY transaksi_id, arah) AS entry_id,
       rekening_id, kode_jenis, tanggal_transaksi, jumlah, if(saldo > 0, saldo, 0) AS saldo_setelah
FROM legs JOIN rekening USING (rekening_id)
