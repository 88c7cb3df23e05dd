-- Loans missing report months between their first and last observed month.
WITH m AS (
  SELECT DISTINCT agr_cred_id, year(d) * 12 + month(d) AS mi
  FROM (SELECT agr_cred_id, CASE WHEN regexp_full_match(report_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(report_dt, '%Y-%m-%d') AS DATE) END AS d FROM portfolio) t WHERE agr_cred_id IS NOT NULL AND d IS NOT NULL
), l AS (SELECT agr_cred_id, min(mi) AS f, max(mi) AS la, count(*) AS observed FROM m GROUP BY agr_cred_id)
SELECT agr_cred_id,
       last_day(make_date(CAST((f - 1) // 12 AS BIGINT), CAST((f - 1) % 12 + 1 AS BIGINT), 1)) AS first_month,
       last_day(make_date(CAST((la - 1) // 12 AS BIGINT), CAST((la - 1) % 12 + 1 AS BIGINT), 1)) AS last_month,
       observed::BIGINT AS observed, (la - f + 1 - observed)::BIGINT AS missing
FROM l WHERE la - f + 1 - observed > 0
