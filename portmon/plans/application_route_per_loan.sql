-- Per eligible loan: applications of the same client dated within [signing month start - 6 months, signing month start] (interval-join form).
WITH eligible AS (
  SELECT * FROM portfolio WHERE agr_cred_id IS NOT NULL AND cred_type IS NOT NULL AND cred_type <> 'Г'
), loans AS (
  SELECT DISTINCT agr_cred_id FROM eligible
), windows AS (
  SELECT DISTINCT agr_cred_id, inn,
         CAST(date_trunc('month', CAST(try_strptime(signed_dt, '%Y-%m-%d') AS DATE)) AS DATE) AS m
  FROM eligible
  WHERE inn IS NOT NULL AND regexp_full_match(signed_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(signed_dt, '%Y-%m-%d') IS NOT NULL
), apps AS (
  SELECT DISTINCT req_id, inn, CAST(try_strptime(req_date, '%Y-%m-%d') AS DATE) AS d
  FROM (SELECT DISTINCT * FROM applications) a
  WHERE regexp_full_match(req_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(req_date, '%Y-%m-%d') IS NOT NULL
), matched AS (
  SELECT w.agr_cred_id, a.req_id, a.d FROM windows w
  JOIN apps a ON a.inn = w.inn AND a.d >= CAST(w.m - INTERVAL 6 MONTH AS DATE) AND a.d <= w.m
)
SELECT l.agr_cred_id, CASE WHEN count(m.req_id) > 0 THEN 1 ELSE 0 END AS route,
       max(m.d) AS latest_req_date, count(DISTINCT m.req_id)::BIGINT AS apps
FROM loans l LEFT JOIN matched m USING (agr_cred_id)
GROUP BY l.agr_cred_id
