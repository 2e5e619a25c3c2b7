-- Held-out customers with probability, decision, tier and rank.
SELECT customer_id, y_true, monthly_charges, round_even(prob * 1e4, 0) / 1e4 AS churn_probability,
    (prob >= 0.1882)::INT AS churn_predicted,
    CASE WHEN churn_probability >= 0.1882 THEN 'High' WHEN churn_probability >= 0.0941 THEN 'Medium' ELSE 'Low' END
        AS risk_tier,
    row_number() OVER (ORDER BY churn_probability DESC, customer_id) AS risk_rank
FROM (SELECT DISTINCT * FROM holdout_scores WHERE prob BETWEEN 0 AND 1)
