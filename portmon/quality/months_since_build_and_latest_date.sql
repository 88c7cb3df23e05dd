-- Months since the build date inside TABLE_SIGNATURE and since the latest valid report date (as of 2025-03-01).
WITH built AS (
  SELECT max(CAST(try_strptime(regexp_extract(TABLE_SIGNATURE, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE)) AS d
  FROM portfolio
), latest AS (
  SELECT max(CASE WHEN regexp_full_match(report_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(report_dt, '%Y-%m-%d') AS DATE) END) AS d
  FROM portfolio
), v AS (
  SELECT 'qt56' AS rule_id, round_even(epoch(TIMESTAMP '2025-03-01 00:00:00' - CAST(d AS TIMESTAMP)) / 2628288, 2)::DOUBLE AS value FROM built
  UNION ALL
  SELECT 'qt57', round_even(epoch(TIMESTAMP '2025-03-01 00:00:00' - CAST(d AS TIMESTAMP)) / 2628288, 2)::DOUBLE FROM latest
)
SELECT rule_id, value, CASE WHEN value >= 2 OR value < 0 THEN 'red' WHEN value > 1 THEN 'yellow' ELSE 'green' END AS color FROM v
