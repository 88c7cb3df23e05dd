-- AUC and PowerStat per date by brute force over all (defaulter, non-defaulter) pairs.
WITH r AS (SELECT report_dt, pd_pit, default_in_1y_flag AS y FROM portfolio
           WHERE cur_default = 0 AND pd_pit IS NOT NULL AND default_in_1y_flag IN (0, 1)),
counts AS (SELECT report_dt, count(*)::BIGINT AS n, count_if(y = 1)::BIGINT AS defaults FROM r GROUP BY report_dt),
wins AS (
  SELECT a.report_dt, sum(CASE WHEN a.pd_pit > b.pd_pit THEN 1.0 WHEN a.pd_pit = b.pd_pit THEN 0.5 ELSE 0.0 END) AS w,
         count(*) AS pairs
  FROM r a JOIN r b ON a.report_dt IS NOT DISTINCT FROM b.report_dt AND a.y = 1 AND b.y = 0
  GROUP BY a.report_dt
)
SELECT c.report_dt, c.n, c.defaults,
       CASE WHEN c.defaults > 0 AND c.defaults < c.n THEN w.w / w.pairs END AS auc,
       CASE WHEN c.defaults > 0 AND c.defaults < c.n THEN 2 * w.w / w.pairs - 1 END AS powerstat
FROM counts c LEFT JOIN wins w ON c.report_dt IS NOT DISTINCT FROM w.report_dt
