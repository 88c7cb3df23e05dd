-- Per ledger id: first restructuring month-end since 2021 and number of distinct event months.
WITH e AS (
  SELECT id, last_day(CAST(try_strptime(default_in_dt, '%Y-%m-%d') AS DATE)) AS me
  FROM restruct WHERE regexp_full_match(default_in_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT id, min(me) AS first_month_end, count(DISTINCT me)::BIGINT AS events, 1 AS restruct
FROM e WHERE me >= DATE '2021-01-01' GROUP BY id
