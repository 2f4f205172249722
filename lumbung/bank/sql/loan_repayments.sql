WITH loans AS (
    SELECT rekening_id, generate_subscripts(pinjaman, 1)::INTEGER AS loan_pos,
           unnest(pinjaman, recursive := true)
    FROM rekening
), months AS (
    SELECT *, (jumlah_pinjaman * 100)::HUGEINT AS cents, (suku_bunga * 10000)::HUGEINT AS points,
           unnest(generate_series(1, tenor))::INTEGER AS angsuran_ke
    FROM loans
    WHERE status IN ('AKTIF', 'MACET') AND jumlah_pinjaman > 0 AND tenor > 0 AND suku_bunga >= 0
      AND tanggal_pencairan IS NOT NULL
), instalments AS (
    SELECT rekening_id, loan_pos, angsuran_ke,
           (tanggal_pencairan + to_months(angsuran_ke))::DATE AS due,
           (((2 * cents + tenor) // (2 * tenor) + (cents * points + 60000) // 120000)
            * 0.01)::DECIMAL(38, 2) AS amount
    FROM months
), owed AS (
    SELECT *, sum(amount) OVER (PARTITION BY rekening_id ORDER BY due, loan_pos) AS owed_so_far
    FROM instalments
    WHERE amount > 0
), payments AS (
    SELECT rekening_id, tanggal_transaksi,
           sum(jumlah) OVER (PARTITION BY rekening_id ORDER BY tanggal_transaksi, transaksi_id)
               AS paid_so_far
    FROM (SELECT DISTINCT * FROM transaksi)
    WHERE kode_jenis = 7 AND status = 'BERHASIL' AND jumlah > 0
      AND tanggal_transaksi < '2025-03-09'
), filled AS (
    SELECT owed.*, coalesce(max(paid_so_far), 0) AS received,
           min(tanggal_transaksi) FILTER (paid_so_far >= owed_so_far) AS paid_at
    FROM owed LEFT JOIN payments USING (rekening_id)
    GROUP BY ALL
)
SELECT rekening_id, loan_pos, angsuran_ke, due, amount,
       least(amount, greatest(received - (owed_so_far - amount), 0))::DECIMAL(38, 2) AS paid,
       paid_at,
       CASE WHEN paid_at::DATE <= due THEN 'DIBAYAR'
            WHEN paid_at IS NOT NULL THEN 'TERLAMBAT'
            WHEN due < '2025-03-09' THEN 'BELUM_DIBAYAR'
            ELSE 'BELUM_JATUH_TEMPO'
       END AS status
FROM filled
