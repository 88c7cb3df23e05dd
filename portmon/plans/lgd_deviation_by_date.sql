-- Realised against long-run model LGD per date.
SELECT report_dt, count(*)::BIGINT AS n, avg(lgd_act) AS mean_actual, avg(lgd_monitoring_longrun) AS mean_forecast,
       avg(lgd_act) - avg(lgd_monitoring_longrun) AS deviation
FROM portfolio WHERE lgd_act IS NOT NULL AND lgd_monitoring_longrun IS NOT NULL GROUP BY report_dt
