-- Key values held by more than one row; names compare lower-cased with trailing spaces ignored.
WITH v AS (
  SELECT 'wh_patients' AS table_name, 'patient_id' AS column_name, CAST(patient_id AS VARCHAR) AS value FROM wh_patients
  UNION ALL SELECT 'wh_patients', 'patient_source_id', rtrim(lower(patient_source_id), ' ') FROM wh_patients
  UNION ALL SELECT 'wh_doctors', 'doctor_id', CAST(doctor_id AS VARCHAR) FROM wh_doctors
  UNION ALL SELECT 'wh_doctors', 'doctor_name', rtrim(lower(doctor_name), ' ') FROM wh_doctors
  UNION ALL SELECT 'wh_hospitals', 'hospital_id', CAST(hospital_id AS VARCHAR) FROM wh_hospitals
  UNION ALL SELECT 'wh_hospitals', 'hospital_name', rtrim(lower(hospital_name), ' ') FROM wh_hospitals
  UNION ALL SELECT 'wh_insurers', 'insurance_id', CAST(insurance_id AS VARCHAR) FROM wh_insurers
  UNION ALL SELECT 'wh_insurers', 'insurance_provider', rtrim(lower(insurance_provider), ' ') FROM wh_insurers
  UNION ALL SELECT 'wh_admissions', 'admission_id', CAST(admission_id AS VARCHAR) FROM wh_admissions
  UNION ALL SELECT 'wh_admissions', 'source_admission_id', source_admission_id FROM wh_admissions
)
SELECT table_name, column_name, value, count(*) AS copies FROM v WHERE value IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
