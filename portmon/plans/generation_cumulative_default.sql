-- Share of each generation's loans with a defaulted row at or before each month on book.
WITH r AS (
  SELECT *, year(d) * 12 + month(d) - (year(s) * 12 + month(s)) AS mob
  FROM (SELECT *, CASE WHEN regexp_full_match(report_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(report_dt, '%Y-%m-%d') AS DATE) END AS d,
          CASE WHEN regexp_full_match(signed_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signed_dt, '%Y-%m-%d') AS DATE) END AS s
        FROM portfolio) t
  WHERE agr_cred_id IS NOT NULL AND d IS NOT NULL AND s IS NOT NULL
), members AS (SELECT DISTINCT generation, agr_cred_id FROM r WHERE generation IS NOT NULL),
cells AS (SELECT DISTINCT generation, mob FROM r WHERE generation IS NOT NULL),
defaults AS (SELECT agr_cred_id, mob FROM r WHERE cur_default = 1)
SELECT generation, mob, loans, defaulted, defaulted / loans AS cum_default_rate FROM (
SELECT c.generation, CAST(c.mob AS INTEGER) AS mob,
  (SELECT count(*) FROM members m WHERE m.generation = c.generation)::BIGINT AS loans,
  (SELECT count(*) FROM members m WHERE m.generation = c.generation
     AND EXISTS (SELECT 1 FROM defaults x WHERE x.agr_cred_id = m.agr_cred_id AND x.mob <= c.mob))::BIGINT AS defaulted
FROM cells c) t
