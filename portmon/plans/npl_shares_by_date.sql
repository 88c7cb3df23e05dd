-- Shares of loan-months more than 90 / more than 0 days past due per report date.
SELECT report_dt,
       avg(CASE WHEN delinq_days > 90 THEN 1 ELSE 0 END)::DOUBLE AS npl91,
       avg(CASE WHEN delinq_days > 0 THEN 1 ELSE 0 END)::DOUBLE AS npl1
FROM portfolio
GROUP BY report_dt
