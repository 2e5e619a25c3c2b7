-- Every identified customer's latest record and its verdict.
SELECT customer_id, record_id, batch_month, churn_probability, risk_tier, model_version,
    count(*) OVER (PARTITION BY customer_id) AS n_records
FROM {{scored_records}} WHERE customer_id != 'UNKNOWN'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_month DESC, received_at DESC, record_id DESC) = 1
