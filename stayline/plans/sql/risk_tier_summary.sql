-- Records per uploaded file and tier.
SELECT batch_id, tier AS risk_tier, count(*) FILTER (own_tier = tier) AS n_records, n_records / count(*) AS share
FROM (SELECT batch_id, risk_tier AS own_tier, unnest(['High', 'Medium', 'Low']) AS tier FROM {{scored_records}})
GROUP BY batch_id, tier
