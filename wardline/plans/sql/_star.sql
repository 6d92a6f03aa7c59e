star AS (
  SELECT f.admission_id, f.source_admission_id, p.patient_source_id, p.patient_name, p.gender, p.blood_type,
         d.doctor_name, f.hospital_id, h.hospital_name, h.hospital_latitude, h.hospital_longitude, i.insurance_provider,
         f.admission_date, f.discharge_date, f.age_at_admission, f.billing_amount, f.length_of_stay,
         f.medical_condition, f.admission_type
  FROM wh_admissions f
  JOIN wh_patients p ON p.patient_id = f.patient_id
  JOIN wh_doctors d ON d.doctor_id = f.doctor_id
  JOIN wh_hospitals h ON h.hospital_id = f.hospital_id
  JOIN wh_insurers i ON i.insurance_id = f.insurance_id
)
