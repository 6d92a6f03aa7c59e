-- Rows of uploads with a good header whose carried non-age column is NULL after cleaning.
-- uses: _cleaning
SELECT upload_id, row_no, null_columns FROM (SELECT cl.upload_id, cl.row_no, lay.columns_ok, list_filter([CASE WHEN has_admission_type AND cl.admission_type IS NULL THEN 'admission_type' END, CASE WHEN has_billing_amount AND cl.billing_value IS NULL THEN 'billing_amount' END, CASE WHEN has_blood_type AND cl.blood_type IS NULL THEN 'blood_type' END, CASE WHEN has_date_of_admission AND cl.date_of_admission IS NULL THEN 'date_of_admission' END, CASE WHEN has_discharge_date AND cl.discharge_date IS NULL THEN 'discharge_date' END, CASE WHEN has_doctor AND cl.doctor IS NULL THEN 'doctor' END, CASE WHEN has_gender AND cl.gender IS NULL THEN 'gender' END, CASE WHEN has_hospital AND cl.hospital IS NULL THEN 'hospital' END, CASE WHEN has_hospital_latitude AND cl.hospital_latitude IS NULL THEN 'hospital_latitude' END, CASE WHEN has_hospital_longitude AND cl.hospital_longitude IS NULL THEN 'hospital_longitude' END, CASE WHEN has_insurance_provider AND cl.insurance_provider IS NULL THEN 'insurance_provider' END, CASE WHEN has_medical_condition AND cl.medical_condition IS NULL THEN 'medical_condition' END, CASE WHEN has_medication AND cl.medication IS NULL THEN 'medication' END, CASE WHEN has_name AND cl.name IS NULL THEN 'name' END, CASE WHEN has_room_number AND cl.room_number IS NULL THEN 'room_number' END, CASE WHEN has_test_results AND cl.test_results IS NULL THEN 'test_results' END], lambda x: x IS NOT NULL) AS null_columns FROM cl JOIN lay USING (upload_id)) WHERE columns_ok AND len(null_columns) > 0
