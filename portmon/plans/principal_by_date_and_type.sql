-- Loan-month count and principal per report date and product type.
SELECT report_dt, cred_type,
       count(agr_cred_id)::BIGINT AS cnt,
       sum(debt_due_rub + debt_ovr_rub)::DOUBLE AS sum
FROM portfolio
GROUP BY report_dt, cred_type
