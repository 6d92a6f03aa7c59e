-- One row per set of identical cleaned rows within an upload.
-- uses: _cleaning
SELECT upload_id, row_no, copies FROM grp
