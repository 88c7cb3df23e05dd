-- Risk averages per date and product type in join form.
WITH performing AS (
  SELECT report_dt, cred_type, avg(pd_pit) AS pd_pit, avg(lgd_monitoring_longrun) AS lgd_lr
  FROM portfolio WHERE cur_default = 0 AND report_dt IS NOT NULL AND cred_type IS NOT NULL
  GROUP BY report_dt, cred_type
), defaulted AS (
  SELECT report_dt, cred_type, avg(lgd_indefault_longrun) AS lgd_id
  FROM portfolio WHERE cur_default = 1 AND report_dt IS NOT NULL AND cred_type IS NOT NULL
  GROUP BY report_dt, cred_type
), expected_loss AS (
  SELECT report_dt, cred_type, avg(pd_pit * lgd_monitoring_longrun) AS el
  FROM portfolio WHERE report_dt IS NOT NULL AND cred_type IS NOT NULL GROUP BY report_dt, cred_type
)
SELECT p.report_dt, p.cred_type, p.pd_pit, p.lgd_lr, d.lgd_id, e.el, 1.0::DOUBLE AS cor
FROM performing p JOIN defaulted d USING (report_dt, cred_type) JOIN expected_loss e USING (report_dt, cred_type)
