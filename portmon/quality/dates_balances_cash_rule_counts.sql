-- Rules on off-balance exposure, event dates before signing, discount rate and negative cash flows.
SELECT rule_id, value, CASE WHEN value > 0 THEN 'red' ELSE 'green' END AS color
FROM (
  SELECT 'qt33' AS rule_id, count_if(off_balance_at_report_dt > 0 AND cred_type = 'РК')::DOUBLE AS value FROM portfolio
  UNION ALL SELECT 'qt34', count_if(off_balance_at_report_dt < 0)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt40', count_if(restruct_dt < signed_dt)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt41', count_if(sell_dt < signed_dt)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt42', count_if(writeoff_dt < signed_dt)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt50', count_if(disc_rate < 0 AND disc_rate > 0.5)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt52', count_if(cash_flow < 0)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt53', count_if(cash_flow_disc < 0)::DOUBLE FROM portfolio
) t
