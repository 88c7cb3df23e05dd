-- Observed one-year default rate against mean PIT PD per date and PIT rating.
SELECT report_dt, rating_pit, count(*)::BIGINT AS n, count_if(default_in_1y_flag = 1)::BIGINT AS defaults,
       count_if(default_in_1y_flag = 1) / count(*) AS observed_dr, avg(pd_pit) AS mean_pd
FROM portfolio WHERE cur_default = 0 AND default_in_1y_flag IS NOT NULL AND rating_pit IS NOT NULL
GROUP BY report_dt, rating_pit
