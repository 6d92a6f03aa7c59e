-- Unseen, non-blank names in the staged uploads, least spelling per match key, ids after the largest by key hash.
-- uses: _cleaning, _staged
, cand AS (
  SELECT rtrim(lower(doctor), ' ') AS k, doctor AS spelling FROM staged
  WHERE doctor IS NOT NULL AND doctor <> ''
    AND rtrim(lower(doctor), ' ') NOT IN (SELECT rtrim(lower(doctor_name), ' ') FROM wh_doctors WHERE doctor_name IS NOT NULL)
), fresh AS (SELECT k, min(spelling) AS name FROM cand GROUP BY k)
SELECT CAST(greatest((SELECT max(doctor_id) FROM wh_doctors), 0) + row_number() OVER (ORDER BY sha256(k)) AS BIGINT) AS doctor_id,
       name AS doctor_name
FROM fresh
