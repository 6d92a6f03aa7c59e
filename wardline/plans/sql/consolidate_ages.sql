-- Kept rows after age consolidation.
-- uses: _cleaning
SELECT upload_id, row_no, age, merged FROM kept
