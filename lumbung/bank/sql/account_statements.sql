WITH counted AS (
    SELECT DISTINCT transaksi_id, rekening_id, rekening_penerima_id, kode_jenis, tanggal_transaksi,
           jumlah
    FROM transaksi
    WHERE status = 'BERHASIL' AND tanggal_transaksi IS NOT NULL AND jumlah > 0
      AND kode_jenis BETWEEN 1 AND 8 AND rekening_id IN (SELECT rekening_id FROM rekening)
      AND (kode_jenis != 4 OR rekening_penerima_id != rekening_id
                              AND rekening_penerima_id IN (SELECT rekening_id FROM rekening))
), entries AS (
    SELECT rekening_id, transaksi_id, tanggal_transaksi,
           if(kode_jenis IN (1, 5, 6), jumlah, -jumlah) AS amount
    FROM counted
    UNION ALL
    SELECT rekening_penerima_id, transaksi_id, tanggal_transaksi, jumlah
    FROM counted
    WHERE kode_jenis = 4
)
SELECT rekening_id, transaksi_id, nasabah_id, row_number() OVER so_far AS line_no,
       tanggal_transaksi, amount,
       (coalesce(saldo, 0) + sum(amount) OVER so_far)::DECIMAL(38, 2) AS balance
FROM entries JOIN rekening USING (rekening_id)
WINDOW so_far AS (PARTITION BY rekening_id ORDER BY tanggal_transaksi, transaksi_id)
