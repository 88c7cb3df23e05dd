-- Healthy rows' balances and the same loans' balances one to four months later in rising buckets (reads base; one pair for each two rows).
WITH rows AS (SELECT row_number() OVER () AS n, * FROM base WHERE agr_cred_id IS NOT NULL AND ym IS NOT NULL),
later AS (
  SELECT h.n,
         sum(CASE WHEN l.ym = h.ym + 1 AND l.delinq_days BETWEEN 1 AND 30 THEN l.balance END) AS rol_1_1,
         sum(CASE WHEN l.ym = h.ym + 2 AND l.delinq_days BETWEEN 31 AND 60 THEN l.balance END) AS hazard_30_2,
         sum(CASE WHEN l.ym = h.ym + 3 AND l.delinq_days BETWEEN 61 AND 90 THEN l.balance END) AS hazard_60_3,
         sum(CASE WHEN l.ym = h.ym + 4 AND l.delinq_days > 90 THEN l.balance END) AS hazard_90_4
  FROM rows h LEFT JOIN rows l ON l.agr_cred_id = h.agr_cred_id AND l.ym > h.ym AND l.ym <= h.ym + 4
  WHERE h.cur_default = 0 AND h.delinq_days < 1 GROUP BY h.n
)
SELECT report_dt, IP, restruct, category_code AS category, route, sum(balance)::DOUBLE AS balance_denom,
       sum(rol_1_1)::DOUBLE AS rol_1_1, sum(hazard_30_2)::DOUBLE AS hazard_30_2, sum(hazard_60_3)::DOUBLE AS hazard_60_3, sum(hazard_90_4)::DOUBLE AS hazard_90_4
FROM rows JOIN later USING (n) GROUP BY report_dt, IP, restruct, category_code, route
