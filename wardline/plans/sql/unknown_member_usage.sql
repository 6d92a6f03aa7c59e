-- Facts pointing at each dimension's Unknown member and their share of all facts.
WITH t AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE patient_id = -1) AS patient, count(*) FILTER (WHERE doctor_id = -1) AS doctor,
  count(*) FILTER (WHERE hospital_id = -1) AS hospital, count(*) FILTER (WHERE insurance_id = -1) AS insurer
  FROM wh_admissions)
SELECT dimension, CAST(n AS BIGINT) AS unknown_facts, CASE WHEN total > 0 THEN n / total ELSE 0.0 END AS share
FROM (SELECT 'patient' AS dimension, patient AS n, total FROM t UNION ALL SELECT 'doctor', doctor, total FROM t
      UNION ALL SELECT 'hospital', hospital, total FROM t UNION ALL SELECT 'insurer', insurer, total FROM t)
