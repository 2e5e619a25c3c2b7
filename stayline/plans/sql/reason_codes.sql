-- The three reasons of every uploaded record.
WITH subjects AS (SELECT record_id AS id, * FROM batch_records)
SELECT id AS record_id, reason_groups, sentences FROM {{reasons}}
