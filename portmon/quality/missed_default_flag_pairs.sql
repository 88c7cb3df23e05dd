-- Pairs of a performing zero-flag row and a default row of the same loan 0 < months <= 12 later (self-join form).
WITH dated AS (
  SELECT *, CASE WHEN regexp_full_match(report_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(report_dt, '%Y-%m-%d') AS DATE) END AS r
  FROM portfolio WHERE agr_cred_id IS NOT NULL
), pairs AS (
  SELECT a.r AS ar, b.r AS br FROM dated a JOIN dated b ON a.agr_cred_id = b.agr_cred_id
  WHERE a.cur_default = 0 AND b.cur_default = 1 AND a.default_in_1y_flag = 0 AND a.r IS NOT NULL AND b.r IS NOT NULL
), gaps AS (
  SELECT round((year(br) - year(ar)) * 12 + (month(br) - month(ar))
    + CASE WHEN day(br) = day(ar) OR (br = last_day(br) AND ar = last_day(ar)) THEN 0 ELSE (day(br) - day(ar)) / 31.0 END, 8) AS gap
  FROM pairs
)
SELECT 'qt3' AS rule_id, count_if(gap > 0 AND gap <= 12)::DOUBLE AS value,
       CASE WHEN count_if(gap > 0 AND gap <= 12) > 0 THEN 'red' ELSE 'green' END AS color
FROM gaps
