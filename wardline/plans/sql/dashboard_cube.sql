-- Facts by every combination of period, hospital, gender and age band.
WITH s AS (
  SELECT f.patient_id, f.hospital_id, f.admission_date AS d, f.billing_amount, f.length_of_stay, p.gender,
         CAST(floor(f.age_at_admission / 10) * 10 AS INTEGER) AS band
  FROM wh_admissions f JOIN wh_patients p ON p.patient_id = f.patient_id JOIN wh_doctors o ON o.doctor_id = f.doctor_id
  JOIN wh_hospitals h ON h.hospital_id = f.hospital_id JOIN wh_insurers i ON i.insurance_id = f.insurance_id
), w AS (
  SELECT * FROM (VALUES (''), ('year'), ('month')) a(per), (VALUES (true), (false)) b(h), (VALUES (true), (false)) c(g), (VALUES (true), (false)) e(b)
)
SELECT array_to_string(list_filter([nullif(per, ''), CASE WHEN h THEN 'hospital' END, CASE WHEN g THEN 'gender' END, CASE WHEN b THEN 'age' END],
                                   lambda x: x IS NOT NULL), ',') AS sliced_by,
       CASE WHEN per <> '' THEN CAST(date_trunc(CASE WHEN per = '' THEN 'day' ELSE per END, d) AS DATE) END AS period_start,
       CASE WHEN h THEN hospital_id END AS hospital_id, CASE WHEN g THEN gender END AS gender, CASE WHEN b THEN band END AS age_band,
       count(*) AS admissions, count(DISTINCT CASE WHEN patient_id <> -1 THEN patient_id END) AS patients,
       coalesce(sum(billing_amount), 0) AS billing, sum(length_of_stay) AS total_stay
FROM s, w GROUP BY ALL
