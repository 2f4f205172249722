SELECT cabang_id, count(*) AS accounts, count(*) FILTER (status = 'AKTIF') AS active_accounts,
       ((20000 * active_accounts + accounts) // (2 * accounts) * 0.01)::DECIMAL(5, 2) AS active_pct,
       dense_rank() OVER (ORDER BY active_pct DESC)::INTEGER AS share_rank
FROM rekening
WHERE cabang_id IS NOT NULL
GROUP BY cabang_id
HAVING accounts >= 20
