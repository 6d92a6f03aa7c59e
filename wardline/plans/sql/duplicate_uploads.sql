-- Uploads whose multiset of raw rows equals that of an earlier upload.
WITH row_text AS (
  SELECT upload_id,
         concat_ws(chr(31), coalesce(name, chr(0)), coalesce(age, chr(0)), coalesce(gender, chr(0)),
           coalesce(blood_type, chr(0)), coalesce(medical_condition, chr(0)), coalesce(date_of_admission, chr(0)),
           coalesce(doctor, chr(0)), coalesce(hospital, chr(0)), coalesce(insurance_provider, chr(0)),
           coalesce(billing_amount, chr(0)), coalesce(room_number, chr(0)), coalesce(admission_type, chr(0)),
           coalesce(discharge_date, chr(0)), coalesce(medication, chr(0)), coalesce(test_results, chr(0)),
           coalesce(hospital_latitude, chr(0)), coalesce(hospital_longitude, chr(0))) AS r
  FROM upload_rows
), content AS (
  SELECT upload_id, count(*) AS rows, string_agg(r, chr(30) ORDER BY r) AS body FROM row_text GROUP BY upload_id
)
SELECT a.upload_id, min(b.upload_id) AS same_as, a.rows
FROM content a JOIN content b ON a.body = b.body AND b.upload_id < a.upload_id
GROUP BY a.upload_id, a.rows
