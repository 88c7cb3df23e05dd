-- Intended two-sided forms of the seven range rules.
SELECT rule_id, value, CASE WHEN value > 0 THEN 'red' ELSE 'green' END AS color
FROM (
  SELECT 'qt11_fixed' AS rule_id, count_if(lgd_act < 0 OR lgd_act > 1)::DOUBLE AS value FROM portfolio
  UNION ALL SELECT 'qt12_fixed', count_if(lgd_indefault_act < 0 OR lgd_indefault_act > 1)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt17_fixed', count_if(lgd_monitoring_longrun < 0 OR lgd_monitoring_longrun > 1)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt19_fixed', count_if(lgd_monitoring_downturn < 0 OR lgd_monitoring_downturn > 1)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt23_fixed', count_if(lgd_indefault_downturn < 0 OR lgd_indefault_downturn > 1)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt26_fixed', count_if(ccf_longrun < 0 OR ccf_longrun > 1)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt50_fixed', count_if(disc_rate < 0 OR disc_rate > 0.5)::DOUBLE FROM portfolio
) t
