WITH staff AS (
    FROM ride_person WHERE peran = 'driver'
), updated AS (
    SELECT person_id, atasan_id AS was,
           (SELECT min(person_id) FROM staff WHERE zona_id = me.zona_id AND is_mitra_premium)
               AS manager_id,
           if(is_mitra_premium = false,
              (SELECT min(person_id) FROM staff
               WHERE zona_id = me.zona_id AND person_id != me.person_id),
              atasan_id) AS atasan_id
    FROM staff me
)
SELECT person_id, manager_id, atasan_id, atasan_id IS DISTINCT FROM was AS changed
FROM updated
