-- Stay of each dated staged row: days to discharge, 0 when missing or earlier.
-- uses: _cleaning, _staged
SELECT upload_id, source_admission_id, date_of_admission, discharge_date,
       CAST(greatest(date_diff('day', date_of_admission, coalesce(discharge_date, date_of_admission)), 0) AS INTEGER) AS length_of_stay
FROM staged WHERE date_of_admission IS NOT NULL
