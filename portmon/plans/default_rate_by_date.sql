-- One-year default rate of performing loans per date, latest twelve dates dropped.
WITH per_date AS (
  SELECT report_dt, avg(default_in_1y_flag)::DOUBLE AS dr
  FROM portfolio WHERE cur_default = 0 GROUP BY report_dt
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY report_dt DESC NULLS LAST) AS rank_from_end FROM per_date
)
SELECT report_dt, dr FROM ranked WHERE rank_from_end > 12
