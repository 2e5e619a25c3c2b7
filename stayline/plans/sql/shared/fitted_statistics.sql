-- Fill values, scaling and levels of the features of `subjects`.
WITH numbers AS (SELECT *, median(value) OVER (PARTITION BY feature) AS fill FROM {{numeric_cells}}),
levels AS (SELECT feature, value, count(*) AS n FROM {{categorical_cells}} GROUP BY ALL)
SELECT feature, count(*) - count(value) AS n_missing, max(fill) AS fill_number, avg(coalesce(value, fill)) AS center,
    CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(coalesce(value, fill)) END AS spread
FROM numbers GROUP BY feature
UNION ALL BY NAME
SELECT feature, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_missing,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS fill_text,
    list(value ORDER BY value) FILTER (value IS NOT NULL) AS levels
FROM levels GROUP BY feature
