-- The five riskiest records of every uploaded file.
SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY churn_probability DESC, record_id)::INT AS risk_rank,
    record_id, customer_id, churn_probability, risk_tier, contract, monthly_charges
FROM {{scored_records}} QUALIFY risk_rank <= 5
