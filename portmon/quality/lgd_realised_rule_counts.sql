-- Rules on realised LGD values and their presence relative to default status.
SELECT rule_id, value,
       CASE WHEN rule_id = 'qt9' THEN (CASE WHEN value > 0 THEN 'yellow' ELSE 'green' END)
            WHEN value > 0 THEN 'red' ELSE 'green' END AS color
FROM (
  SELECT 'qt9' AS rule_id, count_if(lgd_act IS NULL AND default_in_1y_dt IS NOT NULL)::DOUBLE AS value FROM portfolio
  UNION ALL SELECT 'qt10', count_if(lgd_act IS NOT NULL AND cur_default = 1)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt11', count_if(lgd_act < 0 AND lgd_act > 1)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt12', count_if(lgd_indefault_act < 0 AND lgd_indefault_act > 1)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt13', count_if((lgd_indefault_act IS NOT NULL AND cur_default = 0)
                                    OR (lgd_indefault_act IS NULL AND cur_default = 1))::DOUBLE FROM portfolio
) t
