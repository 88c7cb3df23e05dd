-- Applications per month and those followed by a loan of the same client (one comparison for each loan and application).
WITH w AS (
  SELECT DISTINCT inn, CAST(date_trunc('month', CAST(signed_dt AS DATE)) AS DATE) AS m FROM portfolio
  WHERE agr_cred_id IS NOT NULL AND cred_type <> 'Г' AND regexp_full_match(signed_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(signed_dt AS DATE) IS NOT NULL
), a AS (
  SELECT *, CAST(req_date AS DATE) AS d FROM (SELECT DISTINCT * FROM applications)
  WHERE regexp_full_match(req_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(req_date AS DATE) IS NOT NULL
), c AS (
  SELECT a.*, EXISTS (SELECT 1 FROM w WHERE w.inn = a.inn AND a.d <= w.m AND a.d >= w.m - INTERVAL 6 MONTH) AS hit FROM a
), p AS (
  SELECT min(last_day(CAST(report_dt AS DATE))) AS first, max(last_day(CAST(report_dt AS DATE))) AS last FROM portfolio
  WHERE regexp_full_match(report_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(report_dt AS DATE) IS NOT NULL
)
SELECT last_day(d) AS month_end, count(*) AS applications, count(*) FILTER (hit) AS converted, sum(TotalValue)::DOUBLE AS amount,
       (sum(TotalValue) FILTER (hit))::DOUBLE AS converted_amount, count(*) FILTER (hit) / count(*) AS conversion_rate,
       coalesce(any_value(p.first) <= last_day(d) AND any_value(p.last) >= last_day(last_day(d) + INTERVAL 6 MONTH), false) AS complete
FROM c, p GROUP BY last_day(d)
