-- Keys (report date, loan) occurring more than once; NULL is a value.
SELECT 'qt5' AS rule_id, count(*)::DOUBLE AS value, CASE WHEN count(*) > 0 THEN 'red' ELSE 'green' END AS color
FROM (SELECT report_dt, agr_cred_id FROM portfolio GROUP BY report_dt, agr_cred_id HAVING count(*) > 1) t
