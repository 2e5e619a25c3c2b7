-- The ten most confident mistakes of each type.
SELECT CASE WHEN y_true = 0 THEN 'False Positive' ELSE 'False Negative' END AS error_type,
    row_number() OVER (PARTITION BY y_true ORDER BY prob * (2 * y_true - 1), customer_id)::INT AS error_rank,
    customer_id, prob, tenure, contract, internet_service, payment_method, monthly_charges
FROM (SELECT DISTINCT * FROM {{usable_holdout}})
WHERE (prob >= 0.1882)::INT != y_true QUALIFY error_rank <= 10
