SELECT rekening_id, account.cabang_id, count(*) AS transactions, sum(jumlah) AS total_jumlah,
       dense_rank() OVER (PARTITION BY account.cabang_id ORDER BY total_jumlah DESC)::INTEGER
           AS account_rank
FROM (SELECT DISTINCT * FROM transaksi WHERE status = 'BERHASIL' AND jumlah > 0)
JOIN rekening account USING (rekening_id)
WHERE tanggal_transaksi >= '2024-03-08' AND account.cabang_id IS NOT NULL
GROUP BY rekening_id, account.cabang_id
QUALIFY account_rank <= 5
