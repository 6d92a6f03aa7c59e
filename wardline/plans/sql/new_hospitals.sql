-- Unseen hospitals in the staged uploads with their least position and whether positions conflict.
-- uses: _cleaning, _staged
, cand AS (
  SELECT rtrim(lower(hospital), ' ') AS k, hospital, hospital_latitude AS lat, hospital_longitude AS lon FROM staged
  WHERE hospital IS NOT NULL AND hospital <> ''
    AND rtrim(lower(hospital), ' ') NOT IN (SELECT rtrim(lower(hospital_name), ' ') FROM wh_hospitals WHERE hospital_name IS NOT NULL)
), pairs AS (SELECT DISTINCT k, lat, lon FROM cand),
names AS (SELECT k, min(hospital) AS hospital_name FROM cand GROUP BY k),
counted AS (SELECT k, count(*) AS n FROM pairs GROUP BY k),
least AS (SELECT k, lat, lon FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY lat NULLS FIRST, lon NULLS FIRST) AS rn FROM pairs) WHERE rn = 1)
SELECT CAST(greatest((SELECT max(hospital_id) FROM wh_hospitals), 0) + row_number() OVER (ORDER BY sha256(names.k)) AS BIGINT) AS hospital_id,
       names.hospital_name, least.lat AS hospital_latitude, least.lon AS hospital_longitude, counted.n > 1 AS conflict
FROM names JOIN counted USING (k) JOIN least USING (k)
