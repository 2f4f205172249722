WITH broken (rule, row_id, table_name) AS (
    SELECT 'amount_positive', transaksi_id, 'transaksi' FROM transaksi WHERE jumlah <= 0
    UNION
    SELECT 'transaction_status', transaksi_id, 'transaksi' FROM transaksi
    WHERE status NOT IN ('MENUNGGU', 'BERHASIL', 'GAGAL', 'DIBATALKAN')
    UNION
    SELECT 'transfer_accounts', transaksi_id, 'transaksi' FROM transaksi
    WHERE rekening_id = rekening_penerima_id
    UNION
    SELECT 'alert_score', transaksi_id, 'transaksi'
    FROM (SELECT transaksi_id, unnest(fraud_alert) AS alert FROM transaksi)
    WHERE alert.risk_score < 0 OR alert.risk_score > 100
    UNION
    SELECT 'due_after_start', peminjaman_id, 'peminjaman' FROM peminjaman
    WHERE tanggal_jatuh_tempo <= tanggal_pinjam
    UNION
    SELECT 'return_not_early', peminjaman_id, 'peminjaman' FROM peminjaman
    WHERE tanggal_kembali < tanggal_pinjam
    UNION
    SELECT 'fine_positive', peminjaman_id, 'peminjaman' FROM peminjaman WHERE denda.jumlah <= 0
    UNION
    SELECT 'fine_method', peminjaman_id, 'peminjaman' FROM peminjaman
    WHERE denda.metode NOT IN ('tunai', 'kartu_debit', 'transfer_bank', 'dompet_digital')
    UNION
    SELECT 'score_range', baris_id, 'krs' FROM krs WHERE nilai_akhir < 0 OR nilai_akhir > 100
    UNION
    SELECT 'target_positive', produksi_id, 'produksi' FROM produksi WHERE target_jumlah <= 0
)
SELECT * FROM broken
