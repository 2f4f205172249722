SELECT paid.tipe_insentif, count(*) AS jumlah_data, sum(paid.jumlah) AS total_jumlah
FROM (SELECT unnest(insentif) AS paid FROM ride_person)
GROUP BY ALL
ORDER BY jumlah_data DESC, 1 NULLS FIRST
