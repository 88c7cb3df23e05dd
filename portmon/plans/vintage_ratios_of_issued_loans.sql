-- Rows 30+ and 90+ days past due over the rows of issued loans, by generation and months on book.
WITH dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(report_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(report_dt, '%Y-%m-%d') AS DATE) END AS r,
    CASE WHEN regexp_full_match(signed_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signed_dt, '%Y-%m-%d') AS DATE) END AS s
  FROM portfolio
  WHERE cred_type IS NOT NULL AND cred_type <> 'Г' AND signed_dt >= '2021-01-01'
), rows AS (
  SELECT agr_cred_id, generation, delinq_days,
    CAST(ceil(round((year(r) - year(s)) * 12 + (month(r) - month(s))
      + CASE WHEN day(r) = day(s) OR (r = last_day(r) AND s = last_day(s)) THEN 0 ELSE (day(r) - day(s)) / 31.0 END, 8)) AS BIGINT) AS mob
  FROM dated WHERE r IS NOT NULL AND s IS NOT NULL
), counts AS (
  SELECT generation, mob,
    count(CASE WHEN agr_cred_id IN (SELECT agr_cred_id FROM issues WHERE agr_cred_id IS NOT NULL AND signed_dt >= '2021-01-01' AND cred_type <> 'Г') THEN 1 END)::BIGINT AS gen_count,
    count(CASE WHEN delinq_days > 29 THEN 1 END)::BIGINT AS npl_30_count,
    count(CASE WHEN delinq_days > 90 THEN 1 END)::BIGINT AS npl_90_count
  FROM rows GROUP BY generation, mob
)
SELECT *, npl_30_count / nullif(gen_count, 0) AS ratio_30, npl_90_count / nullif(gen_count, 0) AS ratio_90 FROM counts
