-- Issued loans per issue month and product type from 2011 on.
SELECT strftime(CAST(try_strptime(generation, '%Y-%m-%d') AS DATE), '%Y-%m-%d 00:00:00') AS generation, cred_type,
       count(agr_cred_id)::BIGINT AS cnt, sum(debt_due_rub + debt_ovr_rub)::DOUBLE AS sum
FROM issues WHERE generation >= '2011-01-01'
GROUP BY issues.generation, cred_type
