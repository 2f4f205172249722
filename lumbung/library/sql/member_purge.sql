WITH delivered AS (
    SELECT anggota_id, nomor_anggota, email, aktif IS FALSE AS is_erased,
           CASE WHEN nomor_anggota IS NULL OR email IS NULL OR tanggal_daftar IS NULL
                    THEN 'missing_value'
                WHEN anggota_id > min(anggota_id) OVER (PARTITION BY nomor_anggota)
                    THEN 'duplicate_number'
                WHEN anggota_id > min(anggota_id) OVER (PARTITION BY email) THEN 'duplicate_email'
           END AS first_reject
    FROM anggota
), holders AS (
    FROM delivered WHERE first_reject IS NULL AND NOT is_erased
), admitted AS (
    SELECT anggota_id
    FROM delivered
    WHERE first_reject <> 'missing_value' AND NOT is_erased
    QUALIFY anggota_id = min(anggota_id) OVER (PARTITION BY nomor_anggota)
        AND anggota_id = min(anggota_id) OVER (PARTITION BY email)
        AND nomor_anggota NOT IN (SELECT nomor_anggota FROM holders)
        AND email NOT IN (SELECT email FROM holders)
), members AS (
    SELECT anggota_id, is_erased, first_reject,
           CASE WHEN first_reject IS NULL THEN 1
                WHEN anggota_id IN (FROM admitted) THEN 2
           END AS stored_run
    FROM delivered
), loans AS (
    SELECT DISTINCT peminjaman_id, is_erased, stored_run AS member_run,
           eksemplar_id IN (SELECT eksemplar_id FROM eksemplar) AS has_copy,
           CASE WHEN tanggal_pinjam IS NULL OR anggota_id IS NULL OR eksemplar_id IS NULL
                    THEN 'missing_value'
                WHEN stored_run IS DISTINCT FROM 1 THEN 'unknown_member'
                WHEN eksemplar_id NOT IN (SELECT eksemplar_id FROM eksemplar) THEN 'unknown_copy'
           END AS fault
    FROM peminjaman LEFT JOIN members USING (anggota_id)
)
SELECT 'anggota' AS objek, anggota_id AS row_id, stored_run, first_reject
FROM members WHERE NOT is_erased
UNION ALL
SELECT 'peminjaman', peminjaman_id,
       if(fault IS NULL OR fault = 'unknown_member' AND has_copy, member_run, NULL), fault
FROM loans WHERE fault IS NOT NULL OR NOT is_erased
