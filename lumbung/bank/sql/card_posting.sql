WITH paying AS (
    SELECT DISTINCT ON (nasabah_id) nasabah_id, rekening_id, saldo,
           list_min([card.kartu_id FOR card IN kartu IF card.status = 'AKTIF']) AS kartu_id
    FROM rekening
    WHERE status = 'AKTIF'
    ORDER BY nasabah_id, rekening_id
), judged AS (
    SELECT transaksi_id, paying.rekening_id, kartu_id, merchant_id, jumlah, saldo,
           CASE
               WHEN paying.rekening_id IS NULL THEN 'no_account'
               WHEN kartu_id IS NULL THEN 'no_card'
               WHEN merchant_id IS NULL THEN 'no_merchant'
               WHEN coalesce(jumlah, 0) <= 0 THEN 'bad_amount'
               WHEN tanggal_transaksi IS NULL THEN 'no_time'
               WHEN coalesce(status, '') NOT IN ('MENUNGGU', 'BERHASIL', 'GAGAL', 'DIBATALKAN')
                   THEN 'bad_status'
           END AS reject_reason
    FROM (SELECT DISTINCT * FROM transaksi WHERE kode_jenis = 3)
    LEFT JOIN paying USING (nasabah_id)
)
SELECT * EXCLUDE (saldo, reject_reason),
       if(reject_reason IS NULL, if(saldo > 0, saldo, 0), NULL) AS saldo_setelah, reject_reason
FROM judged
