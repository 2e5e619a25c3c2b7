-- All uploaded records with the deployed model's verdict.
WITH subjects AS (SELECT record_id AS id, * FROM batch_records)
SELECT * FROM {{scored}}
