WITH RECURSIVE sites AS (
    SELECT zona_id, nama_zona,
           (SELECT min(person_id) FROM ride_person p
            WHERE p.zona_id = z.zona_id AND peran = 'driver') AS manager_id
    FROM zona z
), own_faults AS (
    SELECT 'zona' AS objek, zona_id AS row_id, manager_id,
           if(nama_zona IS NULL, 'missing_value', NULL) AS fault
    FROM sites
    UNION ALL
    SELECT 'ride_person', person_id, NULL,
           CASE WHEN nama IS NULL OR zona_id IS NULL OR tanggal_daftar IS NULL THEN 'missing_value'
                WHEN zona_id NOT IN (SELECT zona_id FROM zona)
                  OR atasan_id NOT IN (SELECT person_id FROM ride_person) THEN 'unknown_reference'
           END
    FROM ride_person
), links (objek, row_id, parent, parent_id) AS (
    SELECT 'zona', zona_id, 'ride_person', manager_id FROM sites
    UNION ALL
    SELECT 'ride_person', person_id, 'zona', zona_id FROM ride_person
    UNION ALL
    SELECT 'ride_person', person_id, 'ride_person', atasan_id FROM ride_person
), lost (objek, row_id, depth) USING KEY (objek, row_id) AS (
    SELECT objek, row_id, 0 FROM own_faults WHERE fault IS NOT NULL
    UNION ALL
    SELECT DISTINCT l.objek, l.row_id, lost.depth + 1
    FROM lost
    JOIN links l ON l.parent = lost.objek AND l.parent_id = lost.row_id
    ANTI JOIN recurring.lost seen ON seen.objek = l.objek AND seen.row_id = l.row_id
)
SELECT objek, row_id, manager_id,
       coalesce(fault, if(depth > 0, 'rejected_parent', NULL)) AS reject_reason, depth
FROM own_faults LEFT JOIN lost USING (objek, row_id)
