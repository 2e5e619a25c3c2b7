-- Bias-corrected Cramer's V for every ordered pair of categorical columns, from full contingency tables.
WITH cells AS MATERIALIZED (
    SELECT customer_id,
        unnest({{category_cells}} || [{'column_name': 'churn', 'value': churn::VARCHAR}], recursive := true)
    FROM {{clean_subscribers}}
), margins AS (
    SELECT column_name, value, count(*) AS size, count(*) OVER whole AS levels, sum(count(*)) OVER whole AS n
    FROM cells GROUP BY column_name, value WINDOW whole AS (PARTITION BY column_name)
), observed AS (
    SELECT [a.column_name, a.value, b.column_name, b.value] AS cell, count(*) AS seen
    FROM cells AS a JOIN cells AS b USING (customer_id) GROUP BY ALL
), tables AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.levels AS r, b.levels AS k, a.n,
        sum(greatest(abs(coalesce(seen, 0) - a.size * b.size / a.n) - 0.5 * (a.levels = 2 AND b.levels = 2)::INT, 0) ^ 2
            / (a.size * b.size / a.n)) AS chi2
    FROM margins AS a JOIN margins AS b ON true
    LEFT JOIN observed ON cell = [a.column_name, a.value, b.column_name, b.value]
    GROUP BY ALL
), corrected AS (
    SELECT *, greatest(0, chi2 / n - (r - 1) * (k - 1) / (n - 1)) AS phi,
        least(r - (r - 1) ^ 2 / (n - 1), k - (k - 1) ^ 2 / (n - 1)) - 1 AS d
    FROM tables WHERE n > 1
), names AS (SELECT column_name FROM {{allowed_values}} UNION SELECT 'churn')
SELECT column_a, column_b, CASE WHEN column_a = column_b THEN 1 WHEN d > 0 THEN sqrt(phi / d) ELSE 0 END AS cramers_v
FROM names AS a(column_a) JOIN names AS b(column_b) ON true LEFT JOIN corrected USING (column_a, column_b)
