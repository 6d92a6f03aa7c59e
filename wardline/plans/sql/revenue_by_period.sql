-- Facts and billing per date role, grain and period, without gaps.
WITH d AS (
  SELECT 'admission' AS date_role, admission_date AS day, billing_amount FROM wh_admissions
  UNION ALL SELECT 'discharge', discharge_date, billing_amount FROM wh_admissions WHERE discharge_date IS NOT NULL
), g AS (
  SELECT date_role, grain, CAST(date_trunc(grain, day) AS DATE) AS p, count(*) AS n, coalesce(sum(billing_amount), 0) AS b
  FROM d, (VALUES ('day'), ('month'), ('quarter'), ('year')) v(grain) GROUP BY ALL
), c AS (
  SELECT date_role, grain, CAST(unnest(generate_series(min(p), max(p), CASE grain
    WHEN 'day' THEN INTERVAL 1 DAY WHEN 'month' THEN INTERVAL 1 MONTH WHEN 'quarter' THEN INTERVAL 3 MONTH ELSE INTERVAL 1 YEAR END)) AS DATE) AS p
  FROM g GROUP BY date_role, grain
), f AS (
  SELECT date_role, grain, p, coalesce(n, 0) AS n, coalesce(b, 0) AS b FROM c LEFT JOIN g USING (date_role, grain, p)
)
SELECT date_role, grain, p AS period_start, n AS facts, b AS billing,
       lag(b) OVER (PARTITION BY date_role, grain ORDER BY p) AS previous_billing,
       sum(b) OVER (PARTITION BY date_role, grain, year(p) ORDER BY p) AS ytd_billing
FROM f
