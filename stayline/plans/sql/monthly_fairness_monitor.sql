-- The deployed model's rates for the protected groups, per month.
WITH decided AS (
    SELECT *, batch_month AS grp, churn AS y_true, churn_probability AS prob
    FROM {{scored_records}} WHERE churn IN (0, 1)
)
SELECT grp AS batch_month, attribute_name, subgroup, n_records, base_rate, contact_rate, recall_at_tau, recall_gap,
    recall_gap <= 0.05 AS passed
FROM {{protected_group_rates}}
