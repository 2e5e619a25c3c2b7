-- Ids with more than one snapshot row.
SELECT customer_id, count(*) AS n_rows, count(DISTINCT subscribers) AS n_versions,
    count(DISTINCT churn) FILTER (churn IN ('Yes', 'No')) = 2 AS label_conflict
FROM subscribers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
