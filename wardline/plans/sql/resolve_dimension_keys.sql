-- Warehouse ids of each dated staged row, -1 where the value is NULL, blank or unmatched.
-- uses: _cleaning, _staged
SELECT s.upload_id, s.source_admission_id,
  coalesce((SELECT min(p.patient_id) FROM wh_patients p
            WHERE concat_ws('_', s.name, s.gender, s.blood_type) <> ''
              AND rtrim(lower(p.patient_source_id), ' ') = rtrim(lower(concat_ws('_', s.name, s.gender, s.blood_type)), ' ')), -1) AS patient_id,
  coalesce((SELECT min(d.doctor_id) FROM wh_doctors d WHERE s.doctor <> '' AND rtrim(lower(d.doctor_name), ' ') = rtrim(lower(s.doctor), ' ')), -1) AS doctor_id,
  coalesce((SELECT min(h.hospital_id) FROM wh_hospitals h WHERE s.hospital <> '' AND rtrim(lower(h.hospital_name), ' ') = rtrim(lower(s.hospital), ' ')), -1) AS hospital_id,
  coalesce((SELECT min(i.insurance_id) FROM wh_insurers i WHERE s.insurance_provider <> '' AND rtrim(lower(i.insurance_provider), ' ') = rtrim(lower(s.insurance_provider), ' ')), -1) AS insurance_id
FROM staged s WHERE s.date_of_admission IS NOT NULL
