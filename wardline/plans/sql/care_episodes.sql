-- Stays of a patient that share a day, directly or through others.
WITH s AS (
  SELECT patient_id, admission_id, hospital_id, billing_amount, admission_date AS a, greatest(length_of_stay, 0) AS l
  FROM wh_admissions WHERE patient_id <> -1
), m AS (
  SELECT *, a > max(a + l) OVER (PARTITION BY patient_id ORDER BY a, admission_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap FROM s
), e AS (
  SELECT *, sum(CASE WHEN coalesce(gap, true) THEN 1 ELSE 0 END) OVER (PARTITION BY patient_id ORDER BY a, admission_id) AS episode FROM m
)
SELECT patient_id, min(a) AS first_day, max(a + l) AS last_day, count(*) AS facts, count(DISTINCT hospital_id) AS hospitals,
       sum(l) AS total_stay, CAST(max(a + l) - min(a) AS INTEGER) AS episode_days, coalesce(sum(billing_amount), 0) AS billing
FROM e GROUP BY patient_id, episode
