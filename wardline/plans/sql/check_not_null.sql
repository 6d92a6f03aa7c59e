-- NULL count of every required warehouse column.
SELECT 'wh_patients' AS table_name, c AS column_name, CAST(n AS BIGINT) AS null_rows FROM (
  SELECT 'patient_id' AS c, count(*) FILTER (WHERE patient_id IS NULL) AS n FROM wh_patients
  UNION ALL SELECT 'patient_source_id', count(*) FILTER (WHERE patient_source_id IS NULL) FROM wh_patients
  UNION ALL SELECT 'gender', count(*) FILTER (WHERE gender IS NULL) FROM wh_patients
  UNION ALL SELECT 'blood_type', count(*) FILTER (WHERE blood_type IS NULL) FROM wh_patients)
UNION ALL SELECT 'wh_doctors', 'doctor_id', count(*) FILTER (WHERE doctor_id IS NULL) FROM wh_doctors
UNION ALL SELECT 'wh_hospitals', 'hospital_id', count(*) FILTER (WHERE hospital_id IS NULL) FROM wh_hospitals
UNION ALL SELECT 'wh_insurers', 'insurance_id', count(*) FILTER (WHERE insurance_id IS NULL) FROM wh_insurers
UNION ALL SELECT 'wh_admissions', c, n FROM (
  SELECT 'admission_id' AS c, count(*) FILTER (WHERE admission_id IS NULL) AS n FROM wh_admissions
  UNION ALL SELECT 'source_admission_id', count(*) FILTER (WHERE source_admission_id IS NULL) FROM wh_admissions
  UNION ALL SELECT 'patient_id', count(*) FILTER (WHERE patient_id IS NULL) FROM wh_admissions
  UNION ALL SELECT 'doctor_id', count(*) FILTER (WHERE doctor_id IS NULL) FROM wh_admissions
  UNION ALL SELECT 'hospital_id', count(*) FILTER (WHERE hospital_id IS NULL) FROM wh_admissions
  UNION ALL SELECT 'insurance_id', count(*) FILTER (WHERE insurance_id IS NULL) FROM wh_admissions
  UNION ALL SELECT 'admission_date', count(*) FILTER (WHERE admission_date IS NULL) FROM wh_admissions)
