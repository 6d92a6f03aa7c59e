census AS (
  SELECT h.hospital_id, CAST(g.day AS DATE) AS day,
         (SELECT count(*) FROM wh_admissions f
          WHERE f.hospital_id = h.hospital_id AND f.admission_date <= CAST(g.day AS DATE)
            AND CAST(g.day AS DATE) < f.admission_date + f.length_of_stay) AS occupied
  FROM (SELECT DISTINCT hospital_id FROM wh_admissions) h,
       (SELECT unnest(generate_series(min(admission_date), max(admission_date + length_of_stay), INTERVAL 1 DAY)) AS day
        FROM wh_admissions) g
)
