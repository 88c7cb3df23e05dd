-- Month-to-month bucket transitions per date in pair form: each row with each row of its loan one month later, or exit.
WITH r AS (
  SELECT row_number() OVER () AS rid, *, year(d) * 12 + month(d) AS mi,
         CASE WHEN delinq_days IS NULL THEN 'unknown' WHEN delinq_days <= 0 THEN '0' WHEN delinq_days <= 30 THEN '1-30'
              WHEN delinq_days <= 60 THEN '31-60' WHEN delinq_days <= 90 THEN '61-90' ELSE '91+' END AS bucket
  FROM (SELECT *, CASE WHEN regexp_full_match(report_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(report_dt, '%Y-%m-%d') AS DATE) END AS d FROM portfolio) t WHERE agr_cred_id IS NOT NULL AND d IS NOT NULL
), origin AS (SELECT * FROM r WHERE mi < (SELECT max(mi) FROM r)),
pairs AS (
  SELECT o.report_dt, o.bucket AS from_bucket, coalesce(s.bucket, 'exit') AS to_bucket, o.balance_at_report_dt AS bal
  FROM origin o LEFT JOIN r s ON s.agr_cred_id = o.agr_cred_id AND s.mi = o.mi + 1
)
SELECT report_dt, from_bucket, to_bucket, count(*)::BIGINT AS pairs, sum(bal)::DOUBLE AS balance
FROM pairs GROUP BY report_dt, from_bucket, to_bucket
