-- Rules on PD ranges and PD / rating agreement with the default flag.
SELECT rule_id, value, CASE WHEN value > 0 THEN 'red' ELSE 'green' END AS color
FROM (
  SELECT 'qt6' AS rule_id, count_if(pd_ttc > 1 OR pd_ttc < 0 OR pd_pit < 0 OR pd_pit > 1)::DOUBLE AS value FROM portfolio
  UNION ALL SELECT 'qt7', count_if(((pd_ttc = 1 OR pd_pit = 1) AND cur_default = 0)
                                   OR ((pd_ttc <> 1 OR pd_pit <> 1) AND cur_default = 1))::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt43', count_if(pd_rwa > 1 OR pd_rwa < 0)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt44', count_if((pd_rwa = 1 AND cur_default = 0) OR (pd_rwa <> 1 AND cur_default = 1))::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt48', count_if((rating_ttc = 26 AND cur_default = 0) OR (rating_ttc <> 26 AND cur_default = 1))::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt49', count_if((rating_pit = 26 AND cur_default = 0) OR (rating_pit <> 26 AND cur_default = 1))::DOUBLE FROM portfolio
) t
