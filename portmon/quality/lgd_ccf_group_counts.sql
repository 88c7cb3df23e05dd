-- Loans with more than twelve realised LGD / CCF values for one default date.
WITH g AS (SELECT agr_cred_id, default_in_1y_dt, count(lgd_act) AS n_lgd, count(ccf_act) AS n_ccf
           FROM portfolio GROUP BY agr_cred_id, default_in_1y_dt)
SELECT rule_id, value, CASE WHEN value > 0 THEN 'yellow' ELSE 'green' END AS color
FROM (SELECT 'qt8' AS rule_id, count_if(n_lgd > 12)::DOUBLE AS value FROM g
      UNION ALL SELECT 'qt14', count_if(n_ccf > 12)::DOUBLE FROM g) t
