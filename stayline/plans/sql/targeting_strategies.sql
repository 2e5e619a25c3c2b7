-- The three targeting strategies on the held-out rows.
WITH best AS (SELECT threshold FROM {{optimize_threshold}} WHERE strategy = 'profit_optimal'),
contactable AS {{usable_holdout}}, cutoffs(strategy, threshold) AS (
    SELECT 'profit_optimal', coalesce(max(threshold), 0.1882e0) FROM best
    UNION ALL SELECT 'budget_top30', quantile_cont(prob, 0.7) FROM contactable
    UNION ALL SELECT 'budget_top20', quantile_cont(prob, 0.8) FROM contactable
)
SELECT strategy, threshold, n_contacted, contact_rate, capture_rate, precision_at_tau, profit_per_1k
FROM {{campaign_outcomes}} WHERE n_rows > 0
