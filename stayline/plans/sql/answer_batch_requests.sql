-- The answer to every multi-customer request.
WITH subjects AS MATERIALIZED (SELECT * FROM {{accepted_request_records}} WHERE endpoint = '/predict/batch'),
requests AS (SELECT DISTINCT request_id FROM score_requests WHERE endpoint = '/predict/batch'),
refused AS (SELECT DISTINCT request_id FROM {{request_violations}})
SELECT request_id, 200 AS status, count(id)::INT AS total_customers,
    count(*) FILTER (risk_tier = 'High')::INT AS high_count,
    count(*) FILTER (risk_tier = 'Medium')::INT AS medium_count,
    count(*) FILTER (risk_tier = 'Low')::INT AS low_count,
    coalesce(list(customer_id ORDER BY churn_probability DESC, record_no) FILTER (id IS NOT NULL), []) AS customer_ids,
    coalesce(list(churn_probability ORDER BY churn_probability DESC) FILTER (id IS NOT NULL), []) AS probabilities
FROM requests ANTI JOIN refused USING (request_id) LEFT JOIN {{scored}} USING (request_id)
GROUP BY request_id
UNION ALL BY NAME
SELECT request_id, 422 AS status FROM requests JOIN refused USING (request_id)
