-- Loans, exposure, default state and worst delinquency per client (taxpayer id without outer spaces) and month.
WITH l AS (
  SELECT trim(inn, ' ') AS inn, last_day(CAST(report_dt AS DATE)) AS month_end, eks_src_id,
         max(coalesce(balance_at_report_dt, 0) + coalesce(off_balance_at_report_dt, 0)) AS e,
         max(CASE WHEN cur_default = 1 THEN 1 ELSE 0 END) AS d, max(delinq_days) AS q, max(cl_cur_max_delinq) AS s
  FROM portfolio
  WHERE trim(inn, ' ') <> '' AND regexp_full_match(report_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(report_dt AS DATE) IS NOT NULL
  GROUP BY ALL
)
SELECT inn, month_end, count(*) AS loans, sum(e)::DOUBLE AS exposure, coalesce(sum(e) FILTER (d = 0), 0)::DOUBLE AS performing_exposure,
       max(d) AS in_default, max(q) AS max_delinq, max(s) AS stored_max_delinq
FROM l GROUP BY ALL
