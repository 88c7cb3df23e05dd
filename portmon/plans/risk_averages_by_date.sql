-- Risk averages per date in join form: each population aggregated apart, inner-joined on the date.
WITH performing AS (
  SELECT report_dt, avg(pd_pit) AS pd_pit, avg(lgd_monitoring_longrun) AS lgd_lr
  FROM portfolio WHERE cur_default = 0 AND report_dt IS NOT NULL GROUP BY report_dt
), defaulted AS (
  SELECT report_dt, avg(lgd_indefault_longrun) AS lgd_id
  FROM portfolio WHERE cur_default = 1 AND report_dt IS NOT NULL GROUP BY report_dt
), expected_loss AS (
  SELECT report_dt, avg(pd_pit * lgd_monitoring_longrun) AS el
  FROM portfolio WHERE report_dt IS NOT NULL GROUP BY report_dt
)
SELECT p.report_dt, p.pd_pit, p.lgd_lr, d.lgd_id, e.el, 1.0::DOUBLE AS cor
FROM performing p JOIN defaulted d USING (report_dt) JOIN expected_loss e USING (report_dt)
