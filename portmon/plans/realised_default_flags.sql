-- One-year default outcome of performing loan-months, from the loan's own later months.
WITH dated AS (
  SELECT agr_cred_id, last_day(try_strptime(report_dt, '%Y-%m-%d')::DATE) AS month_end, cur_default, default_in_1y_flag
  FROM portfolio
  WHERE agr_cred_id IS NOT NULL AND regexp_full_match(report_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(report_dt, '%Y-%m-%d') IS NOT NULL
), months AS (
  SELECT agr_cred_id, month_end, coalesce(bool_or(cur_default = 1), false) AS defaulted,
         coalesce(bool_or(cur_default = 0), false) AS performing, max(default_in_1y_flag) AS stored_flag
  FROM dated GROUP BY agr_cred_id, month_end
), found AS (
  SELECT p.agr_cred_id, p.month_end, p.stored_flag, min(d.month_end) AS default_month
  FROM months p LEFT JOIN months d
    ON d.agr_cred_id = p.agr_cred_id AND d.defaulted AND d.month_end > p.month_end
   AND d.month_end <= last_day(p.month_end + INTERVAL 12 MONTH)
  WHERE p.performing AND NOT p.defaulted
  GROUP BY p.agr_cred_id, p.month_end, p.stored_flag
)
SELECT agr_cred_id, month_end,
       CAST(CASE WHEN default_month IS NOT NULL THEN 1
                 WHEN last_day(month_end + INTERVAL 12 MONTH) <= (SELECT max(month_end) FROM months) THEN 0 END AS INT) AS flag,
       default_month, stored_flag
FROM found
