SELECT person_id AS user_id, nama, tier,
       (SELECT count(*) FROM ride_order WHERE ride_order.user_id = person_id) AS actual_total_order
FROM ride_person
WHERE peran = 'user'
ORDER BY person_id
