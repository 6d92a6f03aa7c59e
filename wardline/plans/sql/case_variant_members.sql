-- Staged spellings equal to a stored member only up to letter case or trailing spaces.
-- uses: _cleaning, _staged
SELECT 'doctor' AS dimension, d.doctor_name AS stored_name, s.doctor AS variant, count(*) AS rows
FROM staged s JOIN (SELECT DISTINCT doctor_name FROM wh_doctors WHERE doctor_name IS NOT NULL) d
  ON rtrim(lower(d.doctor_name), ' ') = rtrim(lower(s.doctor), ' ')
WHERE s.doctor NOT IN (SELECT doctor_name FROM wh_doctors WHERE doctor_name IS NOT NULL)
GROUP BY 1, 2, 3
UNION ALL
SELECT 'hospital', h.hospital_name, s.hospital, count(*)
FROM staged s JOIN (SELECT DISTINCT hospital_name FROM wh_hospitals WHERE hospital_name IS NOT NULL) h
  ON rtrim(lower(h.hospital_name), ' ') = rtrim(lower(s.hospital), ' ')
WHERE s.hospital NOT IN (SELECT hospital_name FROM wh_hospitals WHERE hospital_name IS NOT NULL)
GROUP BY 1, 2, 3
UNION ALL
SELECT 'insurer', i.insurance_provider, s.insurance_provider, count(*)
FROM staged s JOIN (SELECT DISTINCT insurance_provider FROM wh_insurers WHERE insurance_provider IS NOT NULL) i
  ON rtrim(lower(i.insurance_provider), ' ') = rtrim(lower(s.insurance_provider), ' ')
WHERE s.insurance_provider NOT IN (SELECT insurance_provider FROM wh_insurers WHERE insurance_provider IS NOT NULL)
GROUP BY 1, 2, 3
