-- Key text and SHA-256 key of every upload row.
-- uses: _cleaning
SELECT upload_id, row_no, key_text, sha256(key_text) AS source_admission_id FROM (SELECT *, concat_ws('|', coalesce(name, ''), coalesce(CAST(date_of_admission AS VARCHAR), ''), coalesce(doctor, ''), coalesce(hospital, ''), coalesce(medical_condition, ''), coalesce(billing_text, ''), coalesce(room_number, '')) AS key_text FROM cl)
