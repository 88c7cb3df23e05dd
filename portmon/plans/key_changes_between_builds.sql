-- Keys added, removed, changed (different sets of value tuples) and unchanged per date in both builds.
WITH c AS (SELECT DISTINCT report_dt, agr_cred_id, balance_at_report_dt, delinq_days, cur_default FROM portfolio
           WHERE report_dt IS NOT NULL AND agr_cred_id IS NOT NULL),
p AS (SELECT DISTINCT report_dt, agr_cred_id, balance_at_report_dt, delinq_days, cur_default FROM portfolio_prev
      WHERE report_dt IS NOT NULL AND agr_cred_id IS NOT NULL),
ck AS (SELECT DISTINCT report_dt, agr_cred_id FROM c), pk AS (SELECT DISTINCT report_dt, agr_cred_id FROM p),
c_minus_p AS (SELECT DISTINCT report_dt, agr_cred_id FROM (SELECT * FROM c EXCEPT SELECT * FROM p)),
p_minus_c AS (SELECT DISTINCT report_dt, agr_cred_id FROM (SELECT * FROM p EXCEPT SELECT * FROM c)),
keys AS (
  SELECT coalesce(ck.report_dt, pk.report_dt) AS report_dt, coalesce(ck.agr_cred_id, pk.agr_cred_id) AS agr_cred_id,
         ck.agr_cred_id IS NOT NULL AS in_c, pk.agr_cred_id IS NOT NULL AS in_p
  FROM ck FULL JOIN pk ON ck.report_dt = pk.report_dt AND ck.agr_cred_id = pk.agr_cred_id
), status AS (
  SELECT k.report_dt, k.in_c, k.in_p,
         k.in_c AND k.in_p AND (a.agr_cred_id IS NOT NULL OR b.agr_cred_id IS NOT NULL) AS changed
  FROM keys k
  LEFT JOIN c_minus_p a ON a.report_dt = k.report_dt AND a.agr_cred_id = k.agr_cred_id
  LEFT JOIN p_minus_c b ON b.report_dt = k.report_dt AND b.agr_cred_id = k.agr_cred_id
)
SELECT report_dt, count_if(in_c AND NOT in_p)::BIGINT AS added, count_if(in_p AND NOT in_c)::BIGINT AS removed,
       count_if(changed)::BIGINT AS changed, count_if(in_c AND in_p AND NOT changed)::BIGINT AS unchanged
FROM status GROUP BY report_dt HAVING bool_or(in_c) AND bool_or(in_p)
