-- One typed row per customer whose rows are all alike and valid.
SELECT * REPLACE ({{total_as_number}} AS total_charges, (churn = 'Yes')::INT AS churn)
FROM (SELECT * FROM (SELECT DISTINCT * FROM subscribers) QUALIFY count(*) OVER (PARTITION BY customer_id) = 1)
WHERE {{is_valid_snapshot_row}} AND isfinite(monthly_charges)
