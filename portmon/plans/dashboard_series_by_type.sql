-- Counts and amounts by product type of the portfolio per report date and of issued loans per issue month, one row per measure.
WITH p AS (
  SELECT 'portfolio' AS source, report_dt, cred_type, count(agr_cred_id)::DOUBLE AS cnt, sum(debt_due_rub + debt_ovr_rub)::DOUBLE AS sum
  FROM portfolio GROUP BY report_dt, cred_type
  UNION ALL
  SELECT 'issues', strftime(CAST(try_strptime(generation, '%Y-%m-%d') AS DATE), '%Y-%m-%d 00:00:00'), cred_type,
         count(agr_cred_id)::DOUBLE, sum(debt_due_rub + debt_ovr_rub)::DOUBLE
  FROM issues WHERE generation >= '2011-01-01' GROUP BY generation, cred_type
)
SELECT source, 'cnt' AS measure, report_dt, cred_type, cnt AS value FROM p
UNION ALL SELECT source, 'sum', report_dt, cred_type, sum FROM p
