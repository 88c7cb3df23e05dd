-- Principal, interest and off-balance totals per report date.
SELECT report_dt,
       sum(debt_due_rub)::DOUBLE AS total_due_debt,
       sum(debt_ovr_rub)::DOUBLE AS total_ovr_debt,
       sum(intrst_due_bal_rub)::DOUBLE AS total_due_int,
       sum(intrst_ovr_bal_rub)::DOUBLE AS total_ovr_int,
       sum(debt_due_rub + debt_ovr_rub + intrst_due_bal_rub + intrst_ovr_bal_rub)::DOUBLE AS total_balance,
       sum(off_balance_at_report_dt)::DOUBLE AS total_offbalance
FROM portfolio
GROUP BY report_dt
