-- Default episodes: default months of a loan that share the next month in which it is seen performing.
WITH dated AS (
  SELECT agr_cred_id, last_day(try_strptime(report_dt, '%Y-%m-%d')::DATE) AS month_end, cur_default,
         coalesce(balance_at_report_dt, 0) + coalesce(off_balance_at_report_dt, 0) AS exposure
  FROM portfolio
  WHERE agr_cred_id IS NOT NULL AND cur_default IS NOT NULL AND regexp_full_match(report_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(report_dt, '%Y-%m-%d') IS NOT NULL
), months AS (
  SELECT agr_cred_id, month_end, bool_or(cur_default = 1) AS defaulted, max(exposure)::DOUBLE AS exposure
  FROM dated GROUP BY agr_cred_id, month_end
), followed AS (
  SELECT d.agr_cred_id, d.month_end, d.exposure, min(h.month_end) AS cured
  FROM months d LEFT JOIN months h ON h.agr_cred_id = d.agr_cred_id AND NOT h.defaulted AND h.month_end > d.month_end
  WHERE d.defaulted GROUP BY d.agr_cred_id, d.month_end, d.exposure
)
SELECT agr_cred_id, min(month_end) AS first_month, max(month_end) AS last_month, count(*)::BIGINT AS months,
       arg_min(exposure, month_end) AS exposure_at_default,
       CASE WHEN cured IS NOT NULL THEN 'cured'
            WHEN max(month_end) = (SELECT max(month_end) FROM months) THEN 'open' ELSE 'left' END AS outcome
FROM followed GROUP BY agr_cred_id, cured
