-- Headline cards: latest value of each series, change from the previous date, colour and shown values.
WITH bal AS (
  SELECT report_dt, sum(debt_due_rub)::DOUBLE AS total_due_debt, sum(debt_ovr_rub)::DOUBLE AS total_ovr_debt,
         sum(intrst_due_bal_rub)::DOUBLE AS total_due_int, sum(intrst_ovr_bal_rub)::DOUBLE AS total_ovr_int,
         sum(debt_due_rub + debt_ovr_rub + intrst_due_bal_rub + intrst_ovr_bal_rub)::DOUBLE AS total_balance,
         sum(off_balance_at_report_dt)::DOUBLE AS total_offbalance
  FROM portfolio GROUP BY report_dt
), npl AS (
  SELECT report_dt, avg(CASE WHEN delinq_days > 0 THEN 1 ELSE 0 END)::DOUBLE AS npl1,
         avg(CASE WHEN delinq_days > 90 THEN 1 ELSE 0 END)::DOUBLE AS npl91
  FROM portfolio GROUP BY report_dt
), dr_all AS (
  SELECT report_dt, avg(default_in_1y_flag)::DOUBLE AS dr FROM portfolio WHERE cur_default = 0 GROUP BY report_dt
), dr AS (
  SELECT report_dt, dr FROM (SELECT *, row_number() OVER (ORDER BY report_dt DESC NULLS LAST) AS k FROM dr_all) WHERE k > 12
), cmp AS (
  SELECT c.report_dt, c.defaults_share_curr, p.defaults_share_prev, c.count_curr, p.count_prev
  FROM (SELECT report_dt, count(agr_cred_id)::DOUBLE AS count_curr, avg(cur_default)::DOUBLE AS defaults_share_curr
        FROM portfolio WHERE report_dt IS NOT NULL GROUP BY report_dt) c
  JOIN (SELECT report_dt, count(agr_cred_id)::DOUBLE AS count_prev, avg(cur_default)::DOUBLE AS defaults_share_prev
        FROM portfolio_prev WHERE report_dt IS NOT NULL GROUP BY report_dt) p USING (report_dt)
), series AS (
  UNPIVOT bal ON total_due_debt, total_ovr_debt, total_due_int, total_ovr_int, total_balance, total_offbalance INTO NAME card VALUE value
  UNION ALL BY NAME UNPIVOT npl ON npl1, npl91 INTO NAME card VALUE value
  UNION ALL BY NAME UNPIVOT dr ON dr INTO NAME card VALUE value
  UNION ALL BY NAME UNPIVOT cmp ON defaults_share_curr, defaults_share_prev, count_curr, count_prev INTO NAME card VALUE value
), valid AS (
  SELECT * FROM series WHERE regexp_full_match(report_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(report_dt, '%Y-%m-%d') IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY card ORDER BY report_dt DESC) AS pos,
         lead(value) OVER (PARTITION BY card ORDER BY report_dt DESC) AS prev_value,
         lead(report_dt) OVER (PARTITION BY card ORDER BY report_dt DESC) AS prev_dt
  FROM valid
), cards AS (
  SELECT card, report_dt, value, CASE WHEN prev_dt IS NOT NULL THEN value - prev_value END AS delta,
         card NOT IN ('total_ovr_debt', 'total_ovr_int') AS good_ascending,
         CASE WHEN card IN ('total_due_debt', 'total_ovr_debt', 'total_due_int', 'total_ovr_int', 'total_balance', 'total_offbalance')
              THEN 1e9 ELSE 1.0 END AS scale
  FROM ranked WHERE pos = 1
)
SELECT card, report_dt, value, delta, good_ascending,
       CASE WHEN delta IS NULL THEN NULL WHEN good_ascending <> (delta >= 0) THEN 'red' ELSE 'green' END AS color,
       round_even(value / scale, 2) AS shown_value, round_even(delta / scale, 2) AS shown_delta
FROM cards
