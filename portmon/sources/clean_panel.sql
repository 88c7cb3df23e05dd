-- Different rows whose loan id and valid report date no other row shares.
WITH d AS (SELECT DISTINCT * FROM portfolio)
SELECT * FROM d
WHERE agr_cred_id IS NOT NULL AND regexp_full_match(report_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(report_dt AS DATE) IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY report_dt, agr_cred_id) = 1
