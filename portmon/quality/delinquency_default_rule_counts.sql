-- Rules tying default flags to days past due, reasons and one-year default dates.
SELECT rule_id, value,
       CASE WHEN rule_id = 'qt28' THEN (CASE WHEN value >= 2 OR value < 0 THEN 'red' WHEN value > 1 THEN 'yellow' ELSE 'green' END)
            WHEN value > 0 THEN 'red' ELSE 'green' END AS color
FROM (
  SELECT 'qt1' AS rule_id, count_if(cur_default = 0 AND delinq_days > 90)::DOUBLE AS value FROM portfolio
  UNION ALL SELECT 'qt2', count_if(cur_default = 1 AND length(default_reason) = 0)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt4', count_if(cur_default = 0 AND cl_cur_max_delinq > 90)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt28', count_if(debt_ovr_rub > 0 AND delinq_days = 0)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt51', count_if((default_in_1y_dt IS NULL AND default_in_1y_flag IS NOT NULL)
                                    OR (default_in_1y_dt IS NOT NULL AND default_in_1y_flag IS NULL))::DOUBLE FROM portfolio
) t
