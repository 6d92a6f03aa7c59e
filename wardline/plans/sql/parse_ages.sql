-- Ages truncated to integers.
-- uses: _cleaning
SELECT upload_id, row_no, age FROM cl
