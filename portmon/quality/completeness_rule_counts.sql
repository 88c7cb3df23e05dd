-- Rules counting missing values in key panel columns.
SELECT rule_id, value, CASE WHEN value > 0 THEN 'red' ELSE 'green' END AS color
FROM (
  SELECT 'qt31' AS rule_id, count_if(product IS NULL)::DOUBLE AS value FROM portfolio
  UNION ALL SELECT 'qt32', count_if(cred_type IS NULL)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt35', count_if(report_dt IS NULL)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt37', count_if(agr_cred_id IS NULL)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt38', count_if(inn IS NULL)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt39', count_if(signed_dt IS NULL)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt45', count_if(currency IS NULL)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt46', count_if(rating_ttc IS NULL)::DOUBLE FROM portfolio
  UNION ALL SELECT 'qt47', count_if(rating_pit IS NULL)::DOUBLE FROM portfolio
) t
