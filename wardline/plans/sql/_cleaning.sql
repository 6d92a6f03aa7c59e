tok AS (SELECT upload_id, row_no, CASE WHEN name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE name END AS name, CASE WHEN age IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE age END AS age, CASE WHEN gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gender END AS gender, CASE WHEN blood_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE blood_type END AS blood_type, CASE WHEN medical_condition IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE medical_condition END AS medical_condition, CASE WHEN date_of_admission IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE date_of_admission END AS date_of_admission, CASE WHEN doctor IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE doctor END AS doctor, CASE WHEN hospital IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE hospital END AS hospital, CASE WHEN insurance_provider IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE insurance_provider END AS insurance_provider, CASE WHEN billing_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE billing_amount END AS billing_amount, CASE WHEN room_number IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE room_number END AS room_number, CASE WHEN admission_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE admission_type END AS admission_type, CASE WHEN discharge_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE discharge_date END AS discharge_date, CASE WHEN medication IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE medication END AS medication, CASE WHEN test_results IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE test_results END AS test_results, CASE WHEN hospital_latitude IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE hospital_latitude END AS hospital_latitude, CASE WHEN hospital_longitude IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE hospital_longitude END AS hospital_longitude FROM upload_rows),
st AS (SELECT upload_id, row_no, trim(name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS name, trim(age, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS age, trim(gender, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS gender, trim(blood_type, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS blood_type, trim(medical_condition, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS medical_condition, trim(date_of_admission, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS date_of_admission, trim(doctor, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS doctor, trim(hospital, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS hospital, trim(insurance_provider, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS insurance_provider, trim(billing_amount, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS billing_amount, trim(room_number, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS room_number, trim(admission_type, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS admission_type, trim(discharge_date, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS discharge_date, trim(medication, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS medication, trim(test_results, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS test_results, trim(hospital_latitude, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS hospital_latitude, trim(hospital_longitude, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS hospital_longitude FROM tok),
cl AS (SELECT upload_id, row_no, array_to_string(list_transform(regexp_extract_all(regexp_replace(name, '^(?i:mr|dr)\.[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*', ''), '\pL+|\PL+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS name, CASE WHEN regexp_full_match(age, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(regexp_extract(age, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(age, '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END AS age, gender, blood_type, medical_condition, CASE WHEN regexp_full_match(date_of_admission, '\d{1,2}-\d{1,2}-\d{2}') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(date_of_admission, '-', 3) AS INTEGER) + CASE WHEN CAST(split_part(date_of_admission, '-', 3) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END, CAST(split_part(date_of_admission, '-', 2) AS INTEGER), CAST(split_part(date_of_admission, '-', 1) AS INTEGER)) AS DATE) END AS date_of_admission, array_to_string(list_transform(regexp_extract_all(regexp_replace(doctor, '^(?i:mr|dr)\.[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*', ''), '\pL+|\PL+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS doctor, hospital, insurance_provider, CASE WHEN regexp_full_match(regexp_replace(billing_amount, '[$,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN abs(CAST(regexp_replace(billing_amount, '[$,]', '', 'g') AS DOUBLE)) END AS billing_value, room_number, admission_type, CASE WHEN regexp_full_match(discharge_date, '\d{1,2}-\d{1,2}-\d{2}') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(discharge_date, '-', 3) AS INTEGER) + CASE WHEN CAST(split_part(discharge_date, '-', 3) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END, CAST(split_part(discharge_date, '-', 2) AS INTEGER), CAST(split_part(discharge_date, '-', 1) AS INTEGER)) AS DATE) END AS discharge_date, medication, test_results, hospital_latitude, hospital_longitude, CASE WHEN regexp_full_match(regexp_replace(billing_amount, '[$,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN coalesce(nullif(regexp_extract(regexp_replace(billing_amount, '[$,]', '', 'g'), '^[+-]?0*(\d*)', 1), ''), '0') || '.' || coalesce(nullif(regexp_extract(regexp_replace(billing_amount, '[$,]', '', 'g'), '\.(\d*?)0*$', 1), ''), '0') END AS billing_text FROM st),
hdr AS (SELECT upload_id, list_transform(string_split(regexp_replace(header_line, '^\x{FEFF}', ''), ','), lambda x: lower(replace(x, ' ', '_'))) AS names FROM upload_batches),
layout AS (SELECT upload_id, list_filter(['age', 'billing_amount', 'date_of_admission', 'discharge_date', 'doctor', 'hospital', 'medical_condition', 'name', 'room_number'], lambda c: NOT list_contains(names, c)) AS missing_required, list_filter(names, lambda n: NOT list_contains(['name', 'age', 'gender', 'blood_type', 'medical_condition', 'date_of_admission', 'doctor', 'hospital', 'insurance_provider', 'billing_amount', 'room_number', 'admission_type', 'discharge_date', 'medication', 'test_results', 'hospital_latitude', 'hospital_longitude'], n)) AS unknown_columns, list_contains(names, 'name') AS has_name, list_contains(names, 'gender') AS has_gender, list_contains(names, 'blood_type') AS has_blood_type, list_contains(names, 'medical_condition') AS has_medical_condition, list_contains(names, 'date_of_admission') AS has_date_of_admission, list_contains(names, 'doctor') AS has_doctor, list_contains(names, 'hospital') AS has_hospital, list_contains(names, 'insurance_provider') AS has_insurance_provider, list_contains(names, 'billing_amount') AS has_billing_amount, list_contains(names, 'room_number') AS has_room_number, list_contains(names, 'admission_type') AS has_admission_type, list_contains(names, 'discharge_date') AS has_discharge_date, list_contains(names, 'medication') AS has_medication, list_contains(names, 'test_results') AS has_test_results, list_contains(names, 'hospital_latitude') AS has_hospital_latitude, list_contains(names, 'hospital_longitude') AS has_hospital_longitude FROM hdr),
lay AS (SELECT *, len(missing_required) = 0 AND len(unknown_columns) = 0 AS columns_ok FROM layout),
grp AS (SELECT upload_id, name, age, gender, blood_type, medical_condition, date_of_admission, doctor, hospital, insurance_provider, billing_value, room_number, admission_type, discharge_date, medication, test_results, hospital_latitude, hospital_longitude, min(row_no) AS row_no, count(*) AS copies, arg_min(billing_text, row_no) AS billing_text FROM cl GROUP BY upload_id, name, age, gender, blood_type, medical_condition, date_of_admission, doctor, hospital, insurance_provider, billing_value, room_number, admission_type, discharge_date, medication, test_results, hospital_latitude, hospital_longitude),
judged AS (SELECT grp.*, lay.columns_ok, list_filter([CASE WHEN has_admission_type AND grp.admission_type IS NULL THEN 'admission_type' END, CASE WHEN has_billing_amount AND grp.billing_value IS NULL THEN 'billing_amount' END, CASE WHEN has_blood_type AND grp.blood_type IS NULL THEN 'blood_type' END, CASE WHEN has_date_of_admission AND grp.date_of_admission IS NULL THEN 'date_of_admission' END, CASE WHEN has_discharge_date AND grp.discharge_date IS NULL THEN 'discharge_date' END, CASE WHEN has_doctor AND grp.doctor IS NULL THEN 'doctor' END, CASE WHEN has_gender AND grp.gender IS NULL THEN 'gender' END, CASE WHEN has_hospital AND grp.hospital IS NULL THEN 'hospital' END, CASE WHEN has_hospital_latitude AND grp.hospital_latitude IS NULL THEN 'hospital_latitude' END, CASE WHEN has_hospital_longitude AND grp.hospital_longitude IS NULL THEN 'hospital_longitude' END, CASE WHEN has_insurance_provider AND grp.insurance_provider IS NULL THEN 'insurance_provider' END, CASE WHEN has_medical_condition AND grp.medical_condition IS NULL THEN 'medical_condition' END, CASE WHEN has_medication AND grp.medication IS NULL THEN 'medication' END, CASE WHEN has_name AND grp.name IS NULL THEN 'name' END, CASE WHEN has_room_number AND grp.room_number IS NULL THEN 'room_number' END, CASE WHEN has_test_results AND grp.test_results IS NULL THEN 'test_results' END], lambda x: x IS NOT NULL) AS null_columns FROM grp JOIN lay USING (upload_id)),
merged AS (SELECT upload_id, columns_ok, name, gender, blood_type, medical_condition, date_of_admission, doctor, hospital, insurance_provider, billing_value, room_number, admission_type, discharge_date, medication, test_results, hospital_latitude, hospital_longitude, min(row_no) AS row_no, min(age) AS age, count(*) AS merged, arg_min(billing_text, row_no) AS billing_text FROM judged WHERE len(null_columns) = 0 GROUP BY upload_id, columns_ok, name, gender, blood_type, medical_condition, date_of_admission, doctor, hospital, insurance_provider, billing_value, room_number, admission_type, discharge_date, medication, test_results, hospital_latitude, hospital_longitude),
keyed AS (SELECT *, concat_ws('|', coalesce(name, ''), coalesce(CAST(date_of_admission AS VARCHAR), ''), coalesce(doctor, ''), coalesce(hospital, ''), coalesce(medical_condition, ''), coalesce(billing_text, ''), coalesce(room_number, '')) AS key_text FROM merged),
kept_any AS (SELECT *, sha256(key_text) AS source_admission_id FROM keyed),
kept AS (SELECT * FROM kept_any WHERE columns_ok),
collisions AS (SELECT upload_id, source_admission_id, count(*) AS rows FROM kept GROUP BY 1, 2 HAVING count(*) > 1)
