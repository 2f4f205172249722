SELECT person_id AS user_id, nama AS nama_user, tier, nama_zona, tanggal_daftar
FROM ride_person
JOIN zona USING (zona_id)
WHERE peran = 'user'
ORDER BY user_id
