WITH richest AS (
    SELECT nasabah_id FROM rekening WHERE status = 'AKTIF' AND saldo IS NOT NULL
    GROUP BY 1 ORDER BY sum(saldo) DESC, 1 LIMIT 10
), loans AS (
    SELECT nasabah_id, loan.status, loan.jumlah_pinjaman,
           (SELECT min(produk_pinjaman_id) FROM pengajuan_pinjaman
            WHERE pinjaman_id = loan.pinjaman_id) AS produk_pinjaman_id
    FROM (SELECT nasabah_id, unnest(pinjaman) AS loan FROM rekening)
)
SELECT produk_pinjaman_id, count(*) AS payouts, sum(jumlah_pinjaman) AS total_payout
FROM loans
ANTI JOIN (FROM loans JOIN richest USING (nasabah_id)) USING (produk_pinjaman_id)
WHERE produk_pinjaman_id IS NOT NULL AND status IN ('AKTIF', 'LUNAS') AND jumlah_pinjaman > 0
GROUP BY produk_pinjaman_id
QUALIFY rank() OVER (ORDER BY total_payout DESC) = 1
