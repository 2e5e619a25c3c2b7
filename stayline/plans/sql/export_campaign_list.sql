-- High and Medium customers by their latest record, ranked within the whole base.
WITH latest AS (
    SELECT * FROM {{scored_records}} JOIN {{reason_codes}} USING (record_id) WHERE customer_id != 'UNKNOWN'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_month DESC, received_at DESC, record_id DESC) = 1
)
SELECT customer_id, row_number() OVER (ORDER BY churn_probability DESC, record_id) AS risk_rank, record_id,
    churn_probability, risk_tier, churn_probability >= 0.1882 AS targeted,
    CASE risk_tier WHEN 'High' THEN 'offer' ELSE 'engage' END AS next_action, sentences AS top_reasons,
    tenure, contract, monthly_charges
FROM latest QUALIFY risk_tier != 'Low'
