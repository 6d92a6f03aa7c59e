-- Lower-cased patient keys shared by two or more distinct (name, gender, blood type) triples.
-- uses: _cleaning, _staged
, trip AS (
  SELECT rtrim(lower(name), ' ') AS n, rtrim(lower(gender), ' ') AS g, rtrim(lower(blood_type), ' ') AS b FROM staged
  WHERE name IS NOT NULL AND gender IS NOT NULL AND blood_type IS NOT NULL
  UNION
  SELECT rtrim(lower(patient_name), ' '), rtrim(lower(gender), ' '), rtrim(lower(blood_type), ' ') FROM wh_patients
  WHERE patient_name IS NOT NULL AND gender IS NOT NULL AND blood_type IS NOT NULL
)
SELECT n || '_' || g || '_' || b AS patient_key, count(*) AS triples FROM trip GROUP BY 1 HAVING count(*) > 1
