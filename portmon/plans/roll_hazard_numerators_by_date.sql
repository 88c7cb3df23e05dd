-- Healthy denominators and the same loan's balance 1..4 months later in rising buckets (one self-join per offset).
WITH dated AS (
  SELECT *, CASE WHEN regexp_full_match(report_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(report_dt, '%Y-%m-%d') AS DATE) END AS r
  FROM portfolio
), b AS (
  SELECT agr_cred_id, report_dt, cur_default, delinq_days,
         coalesce(balance_at_report_dt, 0) + coalesce(off_balance_at_report_dt, 0) AS bal,
         year(r) * 12 + month(r) AS mi
  FROM dated WHERE agr_cred_id IS NOT NULL AND r IS NOT NULL AND cred_type IS NOT NULL AND cred_type <> 'Г'
), d AS (
  SELECT row_number() OVER () AS rid, * FROM b WHERE cur_default = 0 AND delinq_days < 1
), n1 AS (
  SELECT d.rid, sum(x.bal) AS v FROM d JOIN b x ON x.agr_cred_id = d.agr_cred_id AND x.mi = d.mi + 1
  WHERE x.delinq_days > 0 AND x.delinq_days < 31 GROUP BY d.rid
), n2 AS (
  SELECT d.rid, sum(x.bal) AS v FROM d JOIN b x ON x.agr_cred_id = d.agr_cred_id AND x.mi = d.mi + 2
  WHERE x.delinq_days > 30 AND x.delinq_days < 61 GROUP BY d.rid
), n3 AS (
  SELECT d.rid, sum(x.bal) AS v FROM d JOIN b x ON x.agr_cred_id = d.agr_cred_id AND x.mi = d.mi + 3
  WHERE x.delinq_days > 60 AND x.delinq_days < 91 GROUP BY d.rid
), n4 AS (
  SELECT d.rid, sum(x.bal) AS v FROM d JOIN b x ON x.agr_cred_id = d.agr_cred_id AND x.mi = d.mi + 4
  WHERE x.delinq_days > 90 GROUP BY d.rid
)
SELECT d.report_dt, sum(d.bal)::DOUBLE AS balance_denom, sum(n1.v)::DOUBLE AS rol_1_1, sum(n2.v)::DOUBLE AS hazard_30_2,
       sum(n3.v)::DOUBLE AS hazard_60_3, sum(n4.v)::DOUBLE AS hazard_90_4
FROM d LEFT JOIN n1 USING (rid) LEFT JOIN n2 USING (rid) LEFT JOIN n3 USING (rid) LEFT JOIN n4 USING (rid)
GROUP BY d.report_dt
