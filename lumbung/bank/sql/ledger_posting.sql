WITH judged AS (
    SELECT transaksi_id, rekening_id, tanggal_transaksi, jumlah, saldo,
           CASE
               WHEN account.nasabah_id IS NULL THEN 'unknown_account'
               WHEN coalesce(jumlah, 0) <= 0 THEN 'bad_amount'
               WHEN tanggal_transaksi IS NULL THEN 'no_time'
               WHEN coalesce(kode_jenis, 0) NOT BETWEEN 1 AND 8
                 OR coalesce(kode_channel, 0) NOT BETWEEN 1 AND 6 THEN 'bad_code'
               WHEN coalesce(request.status, '')
                   NOT IN ('MENUNGGU', 'BERHASIL', 'GAGAL', 'DIBATALKAN') THEN 'bad_status'
               WHEN length(keterangan) > 250 THEN 'long_note'
           END AS reject_reason,
           reject_reason IS NULL AS posted
    FROM (SELECT DISTINCT * FROM transaksi) request
    LEFT JOIN rekening account USING (rekening_id)
    WHERE rekening_id IS NOT NULL AND coalesce(kode_jenis, 0) NOT IN (3, 4)
)
SELECT transaksi_id,
       if(posted, row_number() OVER (PARTITION BY posted ORDER BY transaksi_id), NULL) AS entry_id,
       rekening_id, tanggal_transaksi, jumlah,
       if(posted, if(saldo > 0, saldo, 0), NULL) AS saldo_setelah, reject_reason
FROM judged
