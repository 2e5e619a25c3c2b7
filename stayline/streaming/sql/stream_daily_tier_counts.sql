-- Requests, refusals and tiers per day and caller.
WITH subjects AS MATERIALIZED {{accepted_request_records}}
SELECT requests.sent_at::DATE AS request_day, coalesce(requests.caller, 'unknown') AS caller,
    count(DISTINCT request_id) AS n_requests, count(refused) AS n_refused,
    count(*) FILTER (risk_tier = 'High') AS high_count, count(*) FILTER (risk_tier = 'Medium') AS medium_count,
    count(*) FILTER (risk_tier = 'Low') AS low_count, avg(churn_probability) AS mean_probability
FROM {{parsed_requests}} AS requests
LEFT JOIN (SELECT DISTINCT request_id, true AS refused FROM {{request_violations}}) USING (request_id)
LEFT JOIN {{scored}} USING (request_id)
WHERE requests.sent_at IS NOT NULL GROUP BY 1, 2
