-- Sum of (p - q) ln(p / q) over the ratings of a month or of December 2021, for every month.
WITH r AS (
  SELECT last_day(CAST(report_dt AS DATE)) AS month_end, rating_pit FROM portfolio
  WHERE cur_default = 0 AND rating_pit IS NOT NULL
    AND regexp_full_match(report_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(report_dt AS DATE) IS NOT NULL
), t AS (SELECT month_end, count(*) AS n FROM r GROUP BY 1),
c AS (SELECT month_end, rating_pit, count(*) AS k FROM r GROUP BY 1, 2),
b AS (SELECT rating_pit, k::DOUBLE / n AS q FROM c JOIN t USING (month_end) WHERE month_end = DATE '2021-12-31'),
g AS (SELECT month_end, rating_pit FROM c UNION SELECT month_end, rating_pit FROM t, b),
s AS (
  SELECT g.month_end, coalesce(c.k::DOUBLE / t.n, 0.0001) AS p, coalesce(b.q, 0.0001) AS q
  FROM g JOIN t USING (month_end) LEFT JOIN c ON c.month_end = g.month_end AND c.rating_pit = g.rating_pit
  LEFT JOIN b ON b.rating_pit = g.rating_pit
)
SELECT s.month_end, any_value(t.n) AS n, CASE WHEN (SELECT count(*) FROM b) > 0 THEN sum((p - q) * ln(p / q)) END AS psi
FROM s JOIN t USING (month_end) GROUP BY s.month_end
