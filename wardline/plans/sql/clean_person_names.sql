-- Names and doctors without one leading title, title-cased per run of letters.
-- uses: _cleaning
SELECT upload_id, row_no, name, doctor FROM cl
