WITH grades AS (
    SELECT prodi_id, periode, kode_mk, least(greatest(nilai_akhir, 0), 100) AS score
    FROM krs
    WHERE status = 'DISETUJUI' AND mahasiswa_id IS NOT NULL AND kelas_id IS NOT NULL
      AND nilai_akhir IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mahasiswa_id, kelas_id ORDER BY baris_id) = 1
), means AS (
    SELECT prodi_id, periode, kode_mk, count(*) AS grades,
           (100 * sum(score))::BIGINT / (100 * count(*)) AS mean_score
    FROM grades
    WHERE prodi_id IS NOT NULL AND periode IS NOT NULL AND kode_mk IS NOT NULL
    GROUP BY ALL
)
SELECT *, quantile_cont(mean_score, 0.9) OVER term AS p90
FROM means
WINDOW term AS (PARTITION BY prodi_id, periode)
QUALIFY count(*) OVER term >= 5 AND mean_score > p90 + 1e-12
