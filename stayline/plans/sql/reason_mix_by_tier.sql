-- How often each reason is listed per month and tier.
WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY batch_month, risk_tier) AS in_tier
    FROM {{scored_records}} JOIN {{reason_codes}} USING (record_id)
)
SELECT batch_month, risk_tier, reason_group, count(*) AS n_records,
    count(*) FILTER (reason_group = reason_groups[1]) AS n_first, count(*) / max(in_tier) AS share
FROM (SELECT *, unnest(reason_groups) AS reason_group FROM records)
GROUP BY batch_month, risk_tier, reason_group
