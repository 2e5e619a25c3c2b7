-- The answer to every single-customer request.
WITH subjects AS MATERIALIZED (SELECT * FROM {{accepted_request_records}} WHERE endpoint = '/predict')
SELECT request_id, CASE WHEN id IS NULL THEN 422 ELSE 200 END AS status,
    customer_id, churn_probability, risk_tier, sentences AS top_reasons, model_version
FROM (SELECT DISTINCT request_id FROM score_requests WHERE endpoint = '/predict')
LEFT JOIN {{scored}} USING (request_id) LEFT JOIN {{reasons}} USING (id)
