WITH scores AS (
    SELECT mahasiswa_id, kelas_id, least(greatest(arg_min(nilai_akhir, baris_id), 0), 100) AS score
    FROM krs
    WHERE status = 'DISETUJUI' AND mahasiswa_id IS NOT NULL AND kelas_id IS NOT NULL
      AND nilai_akhir IS NOT NULL
    GROUP BY ALL
)
SELECT mahasiswa_id, kelas_id, least(score + 4, 100)::DECIMAL(5, 2) AS nilai_tugas,
       greatest(score - 2, 0)::DECIMAL(5, 2) AS nilai_uts,
       greatest(score - 1, 0)::DECIMAL(5, 2) AS nilai_uas, score::DECIMAL(5, 2) AS nilai_akhir,
       ['A', 'AB', 'B', 'BC', 'C', 'D', 'E']
           [1 + len([mark FOR mark IN [85, 80, 75, 70, 60, 50] IF score < mark])] AS nilai_huruf
FROM scores
