-- Each month's most profitable fifth of the customers.
WITH latest AS (
    SELECT *, round(churn_probability * 0.3e0 * {{customer_value}} - 50, 7) AS expected_profit
    FROM {{scored_records}} WHERE customer_id != 'UNKNOWN'
    QUALIFY row_number() OVER (PARTITION BY batch_month, customer_id ORDER BY received_at DESC, record_id DESC) = 1
)
SELECT batch_month, customer_id, record_id, churn_probability, expected_profit,
    row_number() OVER (PARTITION BY batch_month ORDER BY expected_profit DESC, record_id) AS contact_rank
FROM latest QUALIFY contact_rank <= (count(*) OVER (PARTITION BY batch_month) + 4) // 5 AND expected_profit > 0
