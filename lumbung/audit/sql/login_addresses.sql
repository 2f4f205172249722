WITH parsed AS (
    SELECT DISTINCT aktivitas_id,
           [try_cast(part AS UTINYINT)::BIGINT FOR part IN split(ip_address, '.')] AS n,
           (len(n) = 4 AND list_count(n) = 4 AND array_to_string(n, '.') = ip_address) IS TRUE
               AS is_valid
    FROM aktivitas_login
)
SELECT aktivitas_id, is_valid,
       if(is_valid, (n[1] << 24) + (n[2] << 16) + (n[3] << 8) + n[4], NULL) AS ip_number,
       if(is_valid, format('{}.{}.{}.0/24', n[1], n[2], n[3]), NULL) AS subnet
FROM parsed
