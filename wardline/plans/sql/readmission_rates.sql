-- Stays followed by another admission of the patient 1 to 30 days after their end.
SELECT hospital_id, medical_condition, count(*) AS stays, count(*) FILTER (again) AS readmitted, count(*) FILTER (again) / count(*) AS rate
FROM (
  SELECT f.hospital_id, f.medical_condition, EXISTS (
    SELECT 1 FROM wh_admissions g
    WHERE g.patient_id = f.patient_id AND g.admission_id <> f.admission_id
      AND g.admission_date BETWEEN f.admission_date + f.length_of_stay + 1 AND f.admission_date + f.length_of_stay + 30
  ) AS again
  FROM wh_admissions f WHERE f.patient_id <> -1
) GROUP BY ALL
