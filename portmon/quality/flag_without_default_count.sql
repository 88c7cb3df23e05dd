-- Flagged observations whose next twelve months hold more than 11 known and no defaulted rows (self-join form).
WITH dated AS (
  SELECT *, CASE WHEN regexp_full_match(report_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(report_dt, '%Y-%m-%d') AS DATE) END AS r
  FROM portfolio WHERE agr_cred_id IS NOT NULL
), pairs AS (
  SELECT a.agr_cred_id, a.report_dt, b.cur_default AS b_default,
    round((year(b.r) - year(a.r)) * 12 + (month(b.r) - month(a.r))
      + CASE WHEN day(b.r) = day(a.r) OR (b.r = last_day(b.r) AND a.r = last_day(a.r)) THEN 0 ELSE (day(b.r) - day(a.r)) / 31.0 END, 8) AS gap
  FROM dated a JOIN dated b ON a.agr_cred_id = b.agr_cred_id
  WHERE a.default_in_1y_flag = 1 AND a.r IS NOT NULL AND b.r IS NOT NULL
), groups AS (
  SELECT agr_cred_id, report_dt FROM pairs WHERE gap > 0 AND gap <= 12
  GROUP BY agr_cred_id, report_dt HAVING count(b_default) > 11 AND max(b_default) = 0
)
SELECT 'qt58' AS rule_id, count(*)::DOUBLE AS value, CASE WHEN count(*) > 0 THEN 'red' ELSE 'green' END AS color FROM groups
