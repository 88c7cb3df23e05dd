-- Rules comparing each row with the previous row of its loan (window form).
WITH ordered AS (
  SELECT *,
    lag(balance_at_report_dt) OVER w AS prev_bal,
    lag(delinq_days) OVER w AS prev_dd,
    lag(report_dt) OVER w AS prev_dt
  FROM portfolio
  WINDOW w AS (PARTITION BY agr_cred_id ORDER BY report_dt ASC NULLS FIRST, eks_src_id ASC NULLS FIRST,
               balance_at_report_dt ASC NULLS FIRST, delinq_days ASC NULLS FIRST, cash_flow ASC NULLS FIRST,
               cash_flow_disc ASC NULLS FIRST)
), dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(report_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(report_dt, '%Y-%m-%d') AS DATE) END AS r,
    CASE WHEN regexp_full_match(prev_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(prev_dt, '%Y-%m-%d') AS DATE) END AS pr
  FROM ordered
)
SELECT rule_id, value, CASE WHEN value > 0 THEN 'red' ELSE 'green' END AS color
FROM (
  SELECT 'qt54' AS rule_id, count_if(balance_at_report_dt = prev_bal AND cash_flow > 0)::DOUBLE AS value FROM dated
  UNION ALL SELECT 'qt55', count_if(balance_at_report_dt = prev_bal AND cash_flow_disc > 0)::DOUBLE FROM dated
  UNION ALL SELECT 'qt59', count_if(delinq_days - prev_dd > date_diff('day', pr, r))::DOUBLE FROM dated
) t
