-- Per upload and patient, the spelling of the latest admission.
-- uses: _cleaning, _staged
SELECT upload_id, key AS patient_source_id, name AS patient_name, gender, blood_type, date_of_admission
FROM (SELECT upload_id, concat_ws('_', name, gender, blood_type) AS key, name, gender, blood_type, date_of_admission,
             row_number() OVER (PARTITION BY upload_id, rtrim(lower(concat_ws('_', name, gender, blood_type)), ' ')
                                ORDER BY date_of_admission DESC NULLS LAST, concat_ws('_', name, gender, blood_type)) AS rn
      FROM staged WHERE name IS NOT NULL AND gender IS NOT NULL AND blood_type IS NOT NULL)
WHERE rn = 1
