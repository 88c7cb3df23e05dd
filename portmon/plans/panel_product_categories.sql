-- Every panel product with its resolved category and code (11 when no category).
WITH lines AS (SELECT *, row_number() OVER () AS line_no FROM product_category),
dim AS (SELECT Product, arg_max(Category, line_no) AS category FROM lines GROUP BY Product),
products AS (SELECT product, count(*)::BIGINT AS rows FROM portfolio GROUP BY product)
SELECT p.product, d.category,
       CASE WHEN d.category IS NULL THEN 11 ELSE
       CASE d.category WHEN '1221+прочее' THEN 1 WHEN 'Карта' THEN 2 WHEN 'Оборотный' THEN 3 WHEN 'Инвестиционный' THEN 4
         WHEN 'DEGL' THEN 5 WHEN 'Овердрафт' THEN 6 WHEN 'Риск на актив' THEN 7 WHEN 'Гарантия' THEN 8
         WHEN 'ФЛ' THEN 9 WHEN 'КСБ' THEN 10 END END AS code,
       p.rows
FROM products p LEFT JOIN dim d ON p.product = d.Product
