-- The first member's contributions and margin for every uploaded record.
WITH subjects AS (SELECT record_id AS id, * FROM batch_records)
SELECT id AS record_id, list(contribution ORDER BY term_id) AS contributions, intercept + sum(contribution) AS margin
FROM {{term_contributions}} JOIN (SELECT * FROM model_members ORDER BY member_id LIMIT 1) USING (member_id)
GROUP BY id, intercept
