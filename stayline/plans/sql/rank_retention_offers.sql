-- Each high-risk customer rescored under every offer that fits them.
WITH latest AS (
    SELECT * FROM {{scored_records}} WHERE customer_id != 'UNKNOWN'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_month DESC, received_at DESC, record_id DESC) = 1
), risky AS (
    SELECT batch_records.*, churn_probability AS unaltered
    FROM batch_records JOIN latest USING (record_id) WHERE risk_tier = 'High'
), offered AS (
    SELECT * REPLACE ('One year' AS contract), 'one_year' AS offer FROM risky WHERE risky.contract = 'Month-to-month'
    UNION ALL
    SELECT * REPLACE ('Yes' AS tech_support), 'free_support'
    FROM risky WHERE internet_service = 'Fiber optic' AND risky.tech_support = 'No'
    UNION ALL
    SELECT * REPLACE ('Credit card (automatic)' AS payment_method, monthly_charges - 5 AS monthly_charges), 'auto_pay'
    FROM risky WHERE risky.payment_method IN ('Electronic check', 'Mailed check')
    UNION ALL
    SELECT * REPLACE (
        if(online_security = 'No', 'Yes', online_security) AS online_security,
        if(online_backup = 'No', 'Yes', online_backup) AS online_backup), 'protection'
    FROM risky WHERE risky.online_security = 'No' OR risky.online_backup = 'No'
), subjects AS (SELECT offer || record_id AS id, * FROM offered)
SELECT customer_id, offer, record_id, unaltered AS churn_probability,
    rescored.churn_probability AS offer_probability, risk_tier AS offer_tier,
    row_number() OVER (PARTITION BY customer_id ORDER BY rescored.churn_probability, offer)::INT AS offer_rank
FROM {{scored}} AS rescored
