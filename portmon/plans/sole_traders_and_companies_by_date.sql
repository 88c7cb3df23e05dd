-- Rows, loans and exposure of sole traders (12-character taxpayer id) and companies per date.
SELECT report_dt, CASE WHEN length(inn) = 12 THEN 'IP' ELSE 'UL' END AS entity, count(*)::BIGINT AS rows,
       count(DISTINCT agr_cred_id)::BIGINT AS loans,
       sum(coalesce(balance_at_report_dt, 0) + coalesce(off_balance_at_report_dt, 0))::DOUBLE AS exposure
FROM portfolio GROUP BY report_dt, entity
