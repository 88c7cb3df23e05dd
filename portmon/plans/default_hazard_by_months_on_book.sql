-- Monthly default hazard by months on book (pair form) and the cumulative default probability.
WITH r AS (
  SELECT *, year(d) * 12 + month(d) AS mi, year(d) * 12 + month(d) - (year(s) * 12 + month(s)) AS mob
  FROM (SELECT *, CASE WHEN regexp_full_match(report_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(report_dt, '%Y-%m-%d') AS DATE) END AS d,
          CASE WHEN regexp_full_match(signed_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signed_dt, '%Y-%m-%d') AS DATE) END AS s
        FROM portfolio) t
  WHERE agr_cred_id IS NOT NULL AND d IS NOT NULL AND s IS NOT NULL
), pairs AS (
  SELECT a.mob, b.cur_default AS nxt FROM r a JOIN r b ON a.agr_cred_id = b.agr_cred_id AND b.mi = a.mi + 1
  WHERE a.cur_default = 0 AND b.cur_default IS NOT NULL
), h AS (
  SELECT CAST(mob AS INTEGER) AS mob, count(*)::BIGINT AS pairs, count_if(nxt = 1)::BIGINT AS defaults,
         count_if(nxt = 1) / count(*) AS hazard
  FROM pairs GROUP BY mob
)
SELECT mob, pairs, defaults, hazard,
       1 - product(1 - hazard) OVER (ORDER BY mob ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_pd
FROM h
