-- Held-out ids that also occur in a training table.
SELECT customer_id, count(*) AS holdout_rows,
    (SELECT count(*) FROM oof_scores WHERE customer_id = held.customer_id) AS oof_rows,
    (SELECT count(*) FROM experiment_scores WHERE customer_id = held.customer_id) AS experiment_rows
FROM holdout_scores AS held
WHERE customer_id IN (SELECT customer_id FROM oof_scores UNION SELECT customer_id FROM experiment_scores)
GROUP BY customer_id
