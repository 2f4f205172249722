WITH accounts AS (
    SELECT *, status IS NOT DISTINCT FROM 'DITUTUP' AS goes FROM rekening
), loans AS (
    SELECT cabang_id, goes, loan.tenor
    FROM accounts, unnest(pinjaman) AS listed (loan)
    WHERE loan IS NOT NULL
), transactions AS (
    SELECT DISTINCT transaksi_id, cabang_id, fraud_alert,
           coalesce(rekening_id IN (SELECT rekening_id FROM accounts WHERE goes)
                    OR rekening_penerima_id IN (SELECT rekening_id FROM accounts WHERE goes),
                    false) AS goes
    FROM transaksi
), stored AS (
    SELECT 'rekening' AS objek, cabang_id, goes FROM accounts
    UNION ALL
    SELECT 'kartu', cabang_id, goes FROM accounts, unnest(kartu) AS listed (card)
    WHERE card IS NOT NULL
    UNION ALL
    SELECT 'pinjaman', cabang_id, goes FROM loans
    UNION ALL
    SELECT 'jadwal_angsuran', cabang_id, goes FROM loans, generate_series(1, tenor)
    UNION ALL
    SELECT 'transaksi', cabang_id, goes FROM transactions
    UNION ALL
    SELECT 'fraud_alert', cabang_id, goes FROM transactions, unnest(fraud_alert) AS listed (alert)
    WHERE alert IS NOT NULL
)
SELECT objek, cabang_id, count(*) FILTER (goes) AS deleted, count(*) FILTER (NOT goes) AS remaining
FROM stored
GROUP BY objek, cabang_id
