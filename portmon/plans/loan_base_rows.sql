-- Panel rows of known product types except guarantees, each with its loan's, ledger id's and product's attributes (reads route, restructured and categories).
WITH dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(report_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(report_dt, '%Y-%m-%d') AS DATE) END AS r,
    CASE WHEN regexp_full_match(signed_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signed_dt, '%Y-%m-%d') AS DATE) END AS s
  FROM portfolio WHERE cred_type <> 'Г'
), issued AS (
  SELECT agr_cred_id AS clear_agr_cred,
         max(debt_ovr_rub + debt_due_rub + unused_limit_rub) AS gen_summ
  FROM issues WHERE signed_dt >= '2021-01-01' AND cred_type <> 'Г' AND agr_cred_id IS NOT NULL GROUP BY agr_cred_id
)
SELECT d.r AS report_dt, d.inn, d.agr_cred_id, d.delinq_days, d.balance_at_report_dt, d.off_balance_at_report_dt, d.cred_type,
       d.unused_limit_rub, d.s AS signed_dt, d.cur_default, d.issue_dt, d.debt_ovr_rub, d.debt_due_rub, d.generation, d.eks_src_id,
       d.product, CAST(date_trunc('month', d.s) AS DATE) AS signed_m, issued.clear_agr_cred, issued.gen_summ,
       coalesce(route.route, 0) AS route, restructured.restruct,
       CAST(ceil(round((year(r) - year(s)) * 12 + (month(r) - month(s))
         + CASE WHEN day(r) = day(s) OR (r = last_day(r) AND s = last_day(s)) THEN 0 ELSE (day(r) - day(s)) / 31.0 END, 8)) AS BIGINT) AS mob,
       d.debt_ovr_rub + d.debt_due_rub + d.unused_limit_rub AS summ,
       CASE WHEN length(d.inn) = 12 THEN 1 ELSE 0 END AS IP,
       categories.category, CASE WHEN categories.category IS NULL THEN 11 ELSE categories.code END AS category_code,
       coalesce(d.balance_at_report_dt, 0) + coalesce(d.off_balance_at_report_dt, 0) AS balance,
       CASE WHEN delinq_days > 0 THEN 1 ELSE 0 END AS dpd1, CASE WHEN delinq_days > 29 THEN 1 ELSE 0 END AS dpd30,
       CASE WHEN delinq_days > 59 THEN 1 ELSE 0 END AS dpd60, CASE WHEN delinq_days > 90 THEN 1 ELSE 0 END AS dpd90,
       year(r) * 12 + month(r) AS ym
FROM dated d
LEFT JOIN route USING (agr_cred_id)
LEFT JOIN issued ON issued.clear_agr_cred = d.agr_cred_id
LEFT JOIN restructured ON restructured.id = d.eks_src_id
LEFT JOIN categories ON categories.Product = d.product
