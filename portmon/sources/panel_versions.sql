-- Different rows of the previous and the current build, apart from the build's name, with the dates of the builds that hold them.
WITH p AS (SELECT DISTINCT * EXCLUDE (TABLE_SIGNATURE) FROM portfolio_prev), c AS (SELECT DISTINCT * EXCLUDE (TABLE_SIGNATURE) FROM portfolio)
SELECT *, DATE '2024-10-11' AS valid_from, DATE '2025-01-14' AS valid_to FROM (SELECT * FROM p EXCEPT SELECT * FROM c)
UNION ALL SELECT *, DATE '2024-10-11', NULL FROM (SELECT * FROM p INTERSECT SELECT * FROM c)
UNION ALL SELECT *, DATE '2025-01-14', NULL FROM (SELECT * FROM c EXCEPT SELECT * FROM p)
