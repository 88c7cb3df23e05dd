-- Default share and observation count of both builds per date as long series.
WITH c AS (
  SELECT report_dt, count(agr_cred_id)::DOUBLE AS count_curr, avg(cur_default)::DOUBLE AS defaults_share_curr
  FROM portfolio WHERE report_dt IS NOT NULL GROUP BY report_dt
), p AS (
  SELECT report_dt, count(agr_cred_id)::DOUBLE AS count_prev, avg(cur_default)::DOUBLE AS defaults_share_prev
  FROM portfolio_prev WHERE report_dt IS NOT NULL GROUP BY report_dt
), j AS (SELECT * FROM c JOIN p USING (report_dt))
SELECT report_dt, 'defaults_share_curr' AS series, defaults_share_curr AS value FROM j
UNION ALL SELECT report_dt, 'defaults_share_prev', defaults_share_prev FROM j
UNION ALL SELECT report_dt, 'count_curr', count_curr FROM j
UNION ALL SELECT report_dt, 'count_prev', count_prev FROM j
