WITH loans AS (
    SELECT rekening_id, generate_subscripts(pinjaman, 1)::INTEGER AS loan_pos,
           unnest(pinjaman, recursive := true)
    FROM rekening
), months AS (
    SELECT *, (jumlah_pinjaman * 100)::HUGEINT AS cents, (suku_bunga * 10000)::HUGEINT AS points,
           unnest(generate_series(1, tenor))::INTEGER AS angsuran_ke
    FROM loans
    WHERE status IN ('AKTIF', 'LUNAS', 'MACET') AND jumlah_pinjaman > 0 AND tenor > 0
      AND suku_bunga IS NOT NULL AND tanggal_pencairan IS NOT NULL
)
SELECT rekening_id, loan_pos, angsuran_ke, pinjaman_id,
       (tanggal_pencairan + to_months(angsuran_ke))::DATE AS tanggal_jatuh_tempo,
       ((2 * cents + tenor) // (2 * tenor) * 0.01)::DECIMAL(20, 2) AS pokok,
       (sign(points) * ((cents * abs(points) + 60000) // 120000) * 0.01)::DECIMAL(20, 2) AS bunga
FROM months
