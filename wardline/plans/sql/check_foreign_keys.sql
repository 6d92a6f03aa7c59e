-- Fact key values that no dimension row holds as its id, NULL keys included.
SELECT 'patient_id' AS column_name, patient_id AS key_value, count(*) AS fact_rows FROM wh_admissions f
  WHERE NOT EXISTS (SELECT 1 FROM wh_patients d WHERE d.patient_id = f.patient_id) GROUP BY 2
UNION ALL SELECT 'doctor_id', doctor_id, count(*) FROM wh_admissions f
  WHERE NOT EXISTS (SELECT 1 FROM wh_doctors d WHERE d.doctor_id = f.doctor_id) GROUP BY 2
UNION ALL SELECT 'hospital_id', hospital_id, count(*) FROM wh_admissions f
  WHERE NOT EXISTS (SELECT 1 FROM wh_hospitals d WHERE d.hospital_id = f.hospital_id) GROUP BY 2
UNION ALL SELECT 'insurance_id', insurance_id, count(*) FROM wh_admissions f
  WHERE NOT EXISTS (SELECT 1 FROM wh_insurers d WHERE d.insurance_id = f.insurance_id) GROUP BY 2
