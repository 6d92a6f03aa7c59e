-- Per upload, new hospitals whose staged rows carry more than one position.
-- uses: _cleaning, _staged
, cand AS (
  SELECT upload_id, rtrim(lower(hospital), ' ') AS k, hospital, hospital_latitude AS lat, hospital_longitude AS lon FROM staged
  WHERE hospital IS NOT NULL AND hospital <> ''
    AND rtrim(lower(hospital), ' ') NOT IN (SELECT rtrim(lower(hospital_name), ' ') FROM wh_hospitals WHERE hospital_name IS NOT NULL)
), pairs AS (SELECT upload_id, k, count(*) AS n FROM (SELECT DISTINCT upload_id, k, lat, lon FROM cand) GROUP BY 1, 2)
SELECT p.upload_id, (SELECT min(c.hospital) FROM cand c WHERE c.upload_id = p.upload_id AND c.k = p.k) AS hospital_name, p.n AS pairs
FROM pairs p WHERE p.n > 1
