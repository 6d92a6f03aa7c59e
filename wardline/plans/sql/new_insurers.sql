-- Unseen, non-blank names in the staged uploads, least spelling per match key, ids after the largest by key hash.
-- uses: _cleaning, _staged
, cand AS (
  SELECT rtrim(lower(insurance_provider), ' ') AS k, insurance_provider AS spelling FROM staged
  WHERE insurance_provider IS NOT NULL AND insurance_provider <> ''
    AND rtrim(lower(insurance_provider), ' ') NOT IN (SELECT rtrim(lower(insurance_provider), ' ') FROM wh_insurers WHERE insurance_provider IS NOT NULL)
), fresh AS (SELECT k, min(spelling) AS name FROM cand GROUP BY k)
SELECT CAST(greatest((SELECT max(insurance_id) FROM wh_insurers), 0) + row_number() OVER (ORDER BY sha256(k)) AS BIGINT) AS insurance_id,
       name AS insurance_provider
FROM fresh
