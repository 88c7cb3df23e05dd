-- Issued loans, and missing loans whose first trusted panel row is from their month of issue.
WITH d AS (SELECT DISTINCT * FROM portfolio), clean AS (
  SELECT * FROM d
  WHERE agr_cred_id IS NOT NULL AND regexp_full_match(report_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(report_dt AS DATE) IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY report_dt, agr_cred_id) = 1
), missing AS (
  SELECT * FROM clean c WHERE NOT EXISTS (SELECT 1 FROM issues i WHERE i.agr_cred_id = c.agr_cred_id)
  QUALIFY row_number() OVER (PARTITION BY agr_cred_id ORDER BY report_dt) = 1
)
SELECT agr_cred_id, generation, signed_dt, cred_type, debt_due_rub, debt_ovr_rub, unused_limit_rub, cur_default, 'issues' AS source FROM issues
UNION ALL
SELECT agr_cred_id, generation, signed_dt, cred_type, debt_due_rub, debt_ovr_rub, unused_limit_rub, cur_default, 'panel'
FROM missing WHERE left(report_dt, 7) = left(generation, 7)
