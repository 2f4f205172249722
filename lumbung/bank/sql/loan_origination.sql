WITH sole AS (
    FROM (SELECT DISTINCT * FROM pengajuan_pinjaman)
    QUALIFY count(*) OVER (PARTITION BY pengajuan_id) = 1
), approved AS (
    SELECT pinjaman_id, pengajuan_id,
           coalesce(list_unique([d.nama_dokumen FOR d IN dokumen]), 0)::BIGINT AS documents,
           coalesce(list_sum([j.nilai_taksiran FOR j IN jaminan IF j.nilai_taksiran > 0]), 0)
               AS collateral
    FROM sole
    WHERE produk_pinjaman_id IS NOT NULL AND status = 'DISETUJUI'
    QUALIFY count(*) OVER (PARTITION BY pinjaman_id) = 1
), judged AS (
    SELECT rekening_id, loan_pos, loan.pinjaman_id, loan.status,
           CASE WHEN loan.pinjaman_id IS NULL OR count(*) OVER (PARTITION BY loan.pinjaman_id) > 1
                THEN 'bad_key'
                WHEN pengajuan_id IS NULL THEN 'bad_application'
                WHEN (loan.jumlah_pinjaman > 0 AND loan.tenor > 0 AND loan.suku_bunga >= 0
                      AND loan.status IN ('AKTIF', 'LUNAS', 'MACET', 'DIBATALKAN')
                      AND loan.tanggal_pencairan IS NOT NULL) IS NOT TRUE
                THEN 'bad_terms' END AS reject_reason
    FROM (SELECT rekening_id, unnest(pinjaman) AS loan,
                 generate_subscripts(pinjaman, 1)::INTEGER AS loan_pos
          FROM rekening)
    LEFT JOIN approved ON approved.pinjaman_id = loan.pinjaman_id
)
SELECT rekening_id, loan_pos, judged.pinjaman_id, pengajuan_id, documents, collateral,
       if(paid, row_number() OVER (PARTITION BY paid ORDER BY judged.pinjaman_id), NULL)
           AS entry_id,
       reject_reason
FROM (SELECT *, reject_reason IS NULL AND status != 'DIBATALKAN' AS paid FROM judged) judged
LEFT JOIN approved ON approved.pinjaman_id = if(reject_reason IS NULL, judged.pinjaman_id, NULL)
