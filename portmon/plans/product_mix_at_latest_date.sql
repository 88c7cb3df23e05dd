-- Loan-month count per product type and its share at the greatest valid report date.
WITH p AS (
  SELECT report_dt, cred_type, count(agr_cred_id)::DOUBLE AS value FROM portfolio
  WHERE regexp_full_match(report_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(report_dt, '%Y-%m-%d') IS NOT NULL
  GROUP BY report_dt, cred_type
)
SELECT report_dt, cred_type, value,
       CASE WHEN value IS NULL OR sum(value) OVER (PARTITION BY report_dt) = 0 THEN NULL
            ELSE value / sum(value) OVER (PARTITION BY report_dt) END AS share
FROM p QUALIFY report_dt = max(report_dt) OVER ()
