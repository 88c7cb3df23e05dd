-- Ten clients with the largest exposure at the latest valid date, with loans and share.
WITH latest AS (
  SELECT * FROM portfolio WHERE regexp_full_match(report_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(report_dt, '%Y-%m-%d') IS NOT NULL
  QUALIFY report_dt = max(report_dt) OVER ()
), total AS (
  SELECT sum(coalesce(balance_at_report_dt, 0) + coalesce(off_balance_at_report_dt, 0)) AS t FROM latest
), clients AS (
  SELECT inn, any_value(report_dt) AS report_dt, sum(coalesce(balance_at_report_dt, 0) + coalesce(off_balance_at_report_dt, 0)) AS exposure,
         count(DISTINCT agr_cred_id)::BIGINT AS loans
  FROM latest WHERE inn IS NOT NULL GROUP BY inn
)
SELECT CAST(row_number() OVER (ORDER BY exposure DESC, inn ASC) AS INTEGER) AS rank, report_dt, inn,
       exposure::DOUBLE AS exposure, loans, (exposure / t)::DOUBLE AS share
FROM clients, total QUALIFY rank <= 10
