-- Current and previous build aggregates per date, joined on dates present in both.
WITH cur_all AS (
  SELECT report_dt, count(agr_cred_id)::DOUBLE AS count_curr, sum(balance_at_report_dt)::DOUBLE AS balance_sum_curr,
         sum(off_balance_at_report_dt)::DOUBLE AS off_balance_sum_curr, avg(cur_default)::DOUBLE AS defaults_share_curr
  FROM portfolio WHERE report_dt IS NOT NULL GROUP BY report_dt
), cur_healthy AS (
  SELECT report_dt, count(default_in_1y_flag)::DOUBLE AS DR_curr FROM portfolio
  WHERE cur_default = 0 AND report_dt IS NOT NULL GROUP BY report_dt
), prev_all AS (
  SELECT report_dt, count(agr_cred_id)::DOUBLE AS count_prev, sum(balance_at_report_dt)::DOUBLE AS balance_sum_prev,
         sum(off_balance_at_report_dt)::DOUBLE AS off_balance_sum_prev, avg(cur_default)::DOUBLE AS defaults_share_prev
  FROM portfolio_prev WHERE report_dt IS NOT NULL GROUP BY report_dt
), prev_healthy AS (
  SELECT report_dt, count(default_in_1y_flag)::DOUBLE AS DR_prev FROM portfolio_prev
  WHERE cur_default = 0 AND report_dt IS NOT NULL GROUP BY report_dt
)
SELECT c.report_dt, c.count_curr, c.balance_sum_curr, c.off_balance_sum_curr, c.defaults_share_curr, ch.DR_curr,
       p.count_prev, p.balance_sum_prev, p.off_balance_sum_prev, p.defaults_share_prev, ph.DR_prev
FROM cur_all c LEFT JOIN cur_healthy ch USING (report_dt)
JOIN prev_all p USING (report_dt) LEFT JOIN prev_healthy ph USING (report_dt)
