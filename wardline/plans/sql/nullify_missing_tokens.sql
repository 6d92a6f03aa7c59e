-- Upload cells with missing-value tokens turned into NULL.
-- uses: _cleaning
SELECT upload_id, row_no, name, age, gender, blood_type, medical_condition, date_of_admission, doctor, hospital, insurance_provider, billing_amount, room_number, admission_type, discharge_date, medication, test_results, hospital_latitude, hospital_longitude FROM tok
