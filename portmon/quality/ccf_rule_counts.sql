-- Rules on credit-conversion factors for credit lines and overdrafts.
SELECT rule_id, value,
       CASE WHEN rule_id = 'qt15' THEN (CASE WHEN value > 0 THEN 'yellow' ELSE 'green' END)
            WHEN value > 0 THEN 'red' ELSE 'green' END AS color
FROM (
  SELECT 'qt15' AS rule_id, count_if(ccf_act IS NULL AND default_in_1y_dt IS NOT NULL AND cred_type IN ('НКЛ', 'ОВ'))::DOUBLE AS value FROM portfolio
  UNION ALL SELECT 'qt16', count_if(ccf_act IS NOT NULL AND cur_default = 1)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt26', count_if(ccf_longrun < 0 AND ccf_longrun > 1)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt27', count_if(((ccf_longrun IS NULL AND cur_default = 0) OR (ccf_longrun IS NOT NULL AND cur_default = 1))
                                    AND cred_type IN ('ВКЛ', 'ОВ'))::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt29', count_if(((ccf_downturn IS NULL AND cur_default = 0) OR (ccf_downturn IS NOT NULL AND cur_default = 1))
                                    AND cred_type IN ('ВКЛ', 'ОВ'))::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt30', count_if(ccf_downturn < ccf_longrun)::DOUBLE FROM portfolio
) t
