-- Share of rows and exposure of loans with a restructuring month-end from 2021 on.
WITH ids AS (
  SELECT DISTINCT id FROM restruct
  WHERE regexp_full_match(default_in_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND last_day(CAST(try_strptime(default_in_dt, '%Y-%m-%d') AS DATE)) >= DATE '2021-01-01'
)
SELECT report_dt, count(*)::BIGINT AS rows, count(ids.id)::BIGINT AS restructured_rows,
       count(ids.id) / count(*) AS share,
       coalesce(sum(CASE WHEN ids.id IS NOT NULL THEN coalesce(balance_at_report_dt, 0) + coalesce(off_balance_at_report_dt, 0) END), 0)::DOUBLE
         AS restructured_exposure
FROM portfolio LEFT JOIN ids ON portfolio.eks_src_id = ids.id
GROUP BY report_dt
