-- Admissions, billing and stay per resolved hospital, each key once from its earliest upload.
-- uses: _cleaning, _staged
, first_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_admission_id ORDER BY upload_id) AS rn
                 FROM staged WHERE date_of_admission IS NOT NULL) WHERE rn = 1
), stored AS (
  SELECT k, hospital_name FROM (SELECT rtrim(lower(hospital_name), ' ') AS k, hospital_name,
         row_number() OVER (PARTITION BY rtrim(lower(hospital_name), ' ') ORDER BY hospital_id) AS rn
         FROM wh_hospitals WHERE hospital_name IS NOT NULL) WHERE rn = 1
), added AS (
  SELECT rtrim(lower(hospital), ' ') AS k, min(hospital) AS hospital_name FROM staged
  WHERE hospital IS NOT NULL AND hospital <> '' AND rtrim(lower(hospital), ' ') NOT IN (SELECT k FROM stored)
  GROUP BY 1
), names AS (SELECT * FROM stored UNION ALL SELECT * FROM added)
SELECT coalesce(n.hospital_name, 'Unknown') AS hospital_name, count(*) AS admissions,
       CAST(sum(f.billing_amount) AS DECIMAL(22,2)) AS billing,
       CAST(sum(greatest(date_diff('day', f.date_of_admission, coalesce(f.discharge_date, f.date_of_admission)), 0)) AS BIGINT) AS total_stay
FROM first_rows f LEFT JOIN names n
  ON n.k = CASE WHEN f.hospital IS NOT NULL AND f.hospital <> '' THEN rtrim(lower(f.hospital), ' ') END
GROUP BY 1
