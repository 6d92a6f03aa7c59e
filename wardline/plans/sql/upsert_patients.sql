-- Type-1 merge of the staged patients: latest spelling per key; known ids kept, new ids after the largest by key hash.
-- uses: _cleaning, _staged
, cand AS (
  SELECT concat_ws('_', name, gender, blood_type) AS key, rtrim(lower(concat_ws('_', name, gender, blood_type)), ' ') AS k,
         name, gender, blood_type, date_of_admission
  FROM staged WHERE name IS NOT NULL AND gender IS NOT NULL AND blood_type IS NOT NULL
), win AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY date_of_admission DESC NULLS LAST, key) AS rn FROM cand) WHERE rn = 1
), known AS (
  SELECT * FROM (SELECT rtrim(lower(patient_source_id), ' ') AS k, patient_id, patient_source_id, patient_name, gender AS g, blood_type AS b,
                        row_number() OVER (PARTITION BY rtrim(lower(patient_source_id), ' ') ORDER BY patient_id) AS rn2
                 FROM wh_patients WHERE patient_source_id IS NOT NULL) WHERE rn2 = 1
), m AS (SELECT win.*, known.patient_id, known.patient_source_id AS known_key, known.patient_name AS old_name, known.g, known.b
         FROM win LEFT JOIN known USING (k))
SELECT patient_id, known_key AS patient_source_id, name AS patient_name, gender, blood_type,
       CASE WHEN name IS NOT DISTINCT FROM old_name AND gender IS NOT DISTINCT FROM g AND blood_type IS NOT DISTINCT FROM b
            THEN 'unchanged' ELSE 'updated' END AS status
FROM m WHERE patient_id IS NOT NULL
UNION ALL
SELECT CAST(greatest((SELECT max(patient_id) FROM wh_patients), 0) + row_number() OVER (ORDER BY sha256(k)) AS BIGINT),
       key, name, gender, blood_type, 'new'
FROM m WHERE patient_id IS NULL
