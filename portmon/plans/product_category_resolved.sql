-- One row per product: category of its last line in file order, code, and whether its lines disagree.
WITH lines AS (SELECT *, row_number() OVER () AS line_no FROM product_category),
last_line AS (SELECT Product, arg_max(Category, line_no) AS category, count(DISTINCT Category) > 1 AS conflicting
              FROM lines GROUP BY Product)
SELECT Product, category,
       CASE category WHEN '1221+прочее' THEN 1 WHEN 'Карта' THEN 2 WHEN 'Оборотный' THEN 3 WHEN 'Инвестиционный' THEN 4
         WHEN 'DEGL' THEN 5 WHEN 'Овердрафт' THEN 6 WHEN 'Риск на актив' THEN 7 WHEN 'Гарантия' THEN 8
         WHEN 'ФЛ' THEN 9 WHEN 'КСБ' THEN 10 END AS code,
       conflicting
FROM last_line
