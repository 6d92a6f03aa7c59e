staged AS (
  SELECT k.upload_id, k.source_admission_id, k.name, k.age, k.gender, k.blood_type, k.medical_condition,
         k.date_of_admission, k.doctor, k.hospital, k.insurance_provider,
         TRY_CAST(round(TRY_CAST(k.billing_text AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) AS billing_amount,
         k.room_number, k.admission_type, k.discharge_date, k.medication, k.test_results,
         CASE WHEN regexp_full_match(k.hospital_latitude, '[+-]?(\d+(\.\d*)?|\.\d+)')
              THEN TRY_CAST(k.hospital_latitude AS DECIMAL(12,6)) END AS hospital_latitude,
         CASE WHEN regexp_full_match(k.hospital_longitude, '[+-]?(\d+(\.\d*)?|\.\d+)')
              THEN TRY_CAST(k.hospital_longitude AS DECIMAL(12,6)) END AS hospital_longitude,
         k.billing_value, k.hospital_latitude AS latitude_text, k.hospital_longitude AS longitude_text
  FROM kept k
  WHERE NOT EXISTS (SELECT 1 FROM collisions c WHERE c.upload_id = k.upload_id)
)
