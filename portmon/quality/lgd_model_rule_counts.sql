-- Rules on model LGD: presence by default status and downturn not below long-run.
SELECT rule_id, value, CASE WHEN value > 0 THEN 'red' ELSE 'green' END AS color
FROM (
  SELECT 'qt17' AS rule_id, count_if(lgd_monitoring_longrun < 0 AND lgd_monitoring_longrun > 1)::DOUBLE AS value FROM portfolio
  UNION ALL SELECT 'qt18', count_if((lgd_monitoring_longrun IS NULL AND cur_default = 0)
                                    OR (lgd_monitoring_longrun IS NOT NULL AND cur_default = 1))::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt19', count_if(lgd_monitoring_downturn < 0 AND lgd_monitoring_downturn > 1)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt20', count_if((lgd_monitoring_downturn IS NULL AND cur_default = 0)
                                    OR (lgd_monitoring_downturn IS NOT NULL AND cur_default = 1))::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt21', count_if(lgd_monitoring_downturn < lgd_monitoring_longrun)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt22', count_if((lgd_indefault_longrun IS NULL AND cur_default = 1)
                                    OR (lgd_indefault_longrun IS NOT NULL AND cur_default = 0))::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt23', count_if(lgd_indefault_downturn < 0 AND lgd_indefault_downturn > 1)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt24', count_if((lgd_indefault_downturn IS NULL AND cur_default = 1)
                                    OR (lgd_indefault_downturn IS NOT NULL AND cur_default = 0))::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt25', count_if(lgd_indefault_downturn < lgd_indefault_longrun)::DOUBLE FROM portfolio
) t
