-- All clean customers with the deployed model's verdict.
WITH subjects AS MATERIALIZED (SELECT customer_id AS id, * FROM {{clean_subscribers}})
SELECT * FROM {{scored}}
