-- Staged values too wide for their warehouse columns (characters for text, integer digits for numbers).
-- uses: _cleaning, _staged
SELECT upload_id, source_admission_id, column_name, CAST(width AS INTEGER) AS width FROM (
  SELECT upload_id, source_admission_id, 'name' AS column_name, length(name) AS width FROM staged WHERE length(name) > 255
  UNION ALL SELECT upload_id, source_admission_id, 'doctor', length(doctor) FROM staged WHERE length(doctor) > 255
  UNION ALL SELECT upload_id, source_admission_id, 'hospital', length(hospital) FROM staged WHERE length(hospital) > 255
  UNION ALL SELECT upload_id, source_admission_id, 'insurance_provider', length(insurance_provider) FROM staged WHERE length(insurance_provider) > 255
  UNION ALL SELECT upload_id, source_admission_id, 'source_admission_id', length(source_admission_id) FROM staged WHERE length(source_admission_id) > 64
  UNION ALL SELECT upload_id, source_admission_id, 'room_number', length(room_number) FROM staged WHERE length(room_number) > 50
  UNION ALL SELECT upload_id, source_admission_id, 'gender', length(gender) FROM staged WHERE length(gender) > 20
  UNION ALL SELECT upload_id, source_admission_id, 'blood_type', length(blood_type) FROM staged WHERE length(blood_type) > 10
  UNION ALL SELECT upload_id, source_admission_id, 'medical_condition', length(medical_condition) FROM staged WHERE length(medical_condition) > 100
  UNION ALL SELECT upload_id, source_admission_id, 'admission_type', length(admission_type) FROM staged WHERE length(admission_type) > 100
  UNION ALL SELECT upload_id, source_admission_id, 'medication', length(medication) FROM staged WHERE length(medication) > 100
  UNION ALL SELECT upload_id, source_admission_id, 'test_results', length(test_results) FROM staged WHERE length(test_results) > 100
  UNION ALL SELECT upload_id, source_admission_id, 'billing_amount', floor(log10(abs(round(billing_value, 2)))) + 1 FROM staged
            WHERE abs(round(billing_value, 2)) >= 1e10
  UNION ALL SELECT upload_id, source_admission_id, 'hospital_latitude', floor(log10(abs(round(latitude, 6)))) + 1 FROM (SELECT *, TRY_CAST(latitude_text AS DOUBLE) AS latitude FROM staged)
            WHERE regexp_full_match(latitude_text, '[+-]?(\d+(\.\d*)?|\.\d+)') AND abs(round(latitude, 6)) >= 1e6
  UNION ALL SELECT upload_id, source_admission_id, 'hospital_longitude', floor(log10(abs(round(longitude, 6)))) + 1 FROM (SELECT *, TRY_CAST(longitude_text AS DOUBLE) AS longitude FROM staged)
            WHERE regexp_full_match(longitude_text, '[+-]?(\d+(\.\d*)?|\.\d+)') AND abs(round(longitude, 6)) >= 1e6
)
