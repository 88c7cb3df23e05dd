-- Default share by issue month and months on book (months between rounded half up).
WITH dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(report_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(report_dt, '%Y-%m-%d') AS DATE) END AS r,
    CASE WHEN regexp_full_match(generation, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(generation, '%Y-%m-%d') AS DATE) END AS g
  FROM portfolio WHERE generation >= '2011-01-01'
), mob AS (
  SELECT generation, cur_default,
    round((year(r) - year(g)) * 12 + (month(r) - month(g))
      + CASE WHEN day(r) = day(g) OR (r = last_day(r) AND g = last_day(g)) THEN 0
             ELSE (day(r) - day(g)) / 31.0 END, 8) AS mb
  FROM dated
)
SELECT generation, mob_rounded AS mob, avg(cur_default)::DOUBLE AS npl
FROM (SELECT generation, cur_default,
             CAST(CASE WHEN mb >= 0 THEN floor(mb + 0.5) ELSE -floor(-mb + 0.5) END AS DOUBLE) AS mob_rounded
      FROM mob) t
GROUP BY generation, mob_rounded
