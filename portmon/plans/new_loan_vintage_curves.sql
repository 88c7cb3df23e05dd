-- Counts and amounts 1+/30+/60+/90+ dpd of loans signed since 2021 by generation and months on book (ceil).
WITH dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(report_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(report_dt, '%Y-%m-%d') AS DATE) END AS r,
    CASE WHEN regexp_full_match(signed_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signed_dt, '%Y-%m-%d') AS DATE) END AS s
  FROM portfolio
  WHERE cred_type IS NOT NULL AND cred_type <> 'Г' AND signed_dt >= '2021-01-01'
), rows AS (
  SELECT generation, delinq_days, debt_ovr_rub + debt_due_rub + unused_limit_rub AS summ,
    CAST(ceil(round((year(r) - year(s)) * 12 + (month(r) - month(s))
      + CASE WHEN day(r) = day(s) OR (r = last_day(r) AND s = last_day(s)) THEN 0 ELSE (day(r) - day(s)) / 31.0 END, 8)) AS BIGINT) AS mob
  FROM dated WHERE r IS NOT NULL AND s IS NOT NULL
)
SELECT generation, mob, count(*)::BIGINT AS rows,
  count(CASE WHEN delinq_days > 0 THEN 1 END)::BIGINT AS npl_1_count, count(CASE WHEN delinq_days > 29 THEN 1 END)::BIGINT AS npl_30_count,
  count(CASE WHEN delinq_days > 59 THEN 1 END)::BIGINT AS npl_60_count, count(CASE WHEN delinq_days > 90 THEN 1 END)::BIGINT AS npl_90_count,
  coalesce(sum(CASE WHEN delinq_days > 0 THEN summ END), 0)::DOUBLE AS npl_1_summ,
  coalesce(sum(CASE WHEN delinq_days > 29 THEN summ END), 0)::DOUBLE AS npl_30_summ,
  coalesce(sum(CASE WHEN delinq_days > 59 THEN summ END), 0)::DOUBLE AS npl_60_summ,
  coalesce(sum(CASE WHEN delinq_days > 90 THEN summ END), 0)::DOUBLE AS npl_90_summ
FROM rows GROUP BY generation, mob
