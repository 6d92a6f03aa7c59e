-- Dated staged rows whose key is not yet a fact.
-- uses: _cleaning, _staged
SELECT upload_id, source_admission_id, date_of_admission FROM staged s
WHERE date_of_admission IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_admissions f WHERE f.source_admission_id = s.source_admission_id)
