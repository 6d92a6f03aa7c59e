-- Typed staging rows of uploads with a good header and no colliding keys.
-- uses: _cleaning, _staged
SELECT upload_id, source_admission_id, name, age, gender, blood_type, medical_condition, date_of_admission, doctor,
       hospital, insurance_provider, billing_amount, room_number, admission_type, discharge_date, medication,
       test_results, hospital_latitude, hospital_longitude
FROM staged
