-- Billing value and canonical billing text.
-- uses: _cleaning
SELECT upload_id, row_no, billing_value, billing_text FROM cl
