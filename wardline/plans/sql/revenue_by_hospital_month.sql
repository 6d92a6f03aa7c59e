-- Billing, admissions and total stay per hospital and admission month.
-- uses: _star
SELECT hospital_id, CAST(date_trunc('month', admission_date) AS DATE) AS month_start, min(hospital_name) AS hospital_name,
       count(*) AS admissions, CAST(sum(billing_amount) AS DECIMAL(22,2)) AS billing, CAST(sum(length_of_stay) AS BIGINT) AS total_stay
FROM star GROUP BY 1, 2
