-- Keys shared by several kept rows of one upload.
-- uses: _cleaning
SELECT upload_id, source_admission_id, rows FROM collisions
