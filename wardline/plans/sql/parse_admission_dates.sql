-- Dates read as D-M-YY.
-- uses: _cleaning
SELECT upload_id, row_no, date_of_admission, discharge_date FROM cl
