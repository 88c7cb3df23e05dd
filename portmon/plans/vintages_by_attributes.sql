-- Vintage denominators and past-due counts and amounts of loans signed since 2021 (reads base).
SELECT generation, mob, IP, restruct, category_code AS category, route,
       count(clear_agr_cred)::DOUBLE AS gen_count, sum(gen_summ)::DOUBLE AS gen_summ,
       sum(dpd1)::DOUBLE AS npl_1_count, sum(dpd30)::DOUBLE AS npl_30_count, sum(dpd60)::DOUBLE AS npl_60_count, sum(dpd90)::DOUBLE AS npl_90_count,
       sum(CASE WHEN dpd1 = 1 THEN summ ELSE 0 END)::DOUBLE AS npl_1_summ, sum(CASE WHEN dpd30 = 1 THEN summ ELSE 0 END)::DOUBLE AS npl_30_summ,
       sum(CASE WHEN dpd60 = 1 THEN summ ELSE 0 END)::DOUBLE AS npl_60_summ, sum(CASE WHEN dpd90 = 1 THEN summ ELSE 0 END)::DOUBLE AS npl_90_summ
FROM base WHERE signed_dt >= DATE '2021-01-01' GROUP BY ALL
