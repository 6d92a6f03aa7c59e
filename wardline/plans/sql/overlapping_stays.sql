-- Pairs of a patient's admissions that cover a common day.
WITH s AS (
  SELECT patient_id, admission_id, admission_date AS a, admission_date + length_of_stay AS b
  FROM wh_admissions WHERE patient_id <> -1 AND length_of_stay > 0
)
SELECT x.patient_id, x.admission_id, y.admission_id AS other_admission_id, greatest(x.a, y.a) AS first_shared_day,
       CAST(least(x.b, y.b) - greatest(x.a, y.a) AS INTEGER) AS shared_days
FROM s x JOIN s y ON x.patient_id = y.patient_id AND x.admission_id < y.admission_id AND greatest(x.a, y.a) < least(x.b, y.b)
