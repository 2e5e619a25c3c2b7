-- The best threshold beside the budget cutoffs and benchmarks.
WITH contactable AS {{threshold_scores}}, cutoffs(strategy, threshold) AS (
    SELECT 'profit_optimal', first(threshold ORDER BY round(net_profit, 2) DESC, threshold) FROM {{profit_curve}}
    UNION ALL SELECT 'budget_top30', quantile_cont(prob, 0.7) FROM contactable
    UNION ALL SELECT 'budget_top20', quantile_cont(prob, 0.8) FROM contactable
    UNION ALL VALUES ('contact_all', 0e0), ('contact_none', 1.01e0), ('default_half', 0.5e0)
)
SELECT strategy, threshold, n_contacted, contact_rate, churners_contacted, capture_rate,
    total_cost, revenue, net_profit, profit_per_1k
FROM {{campaign_outcomes}} WHERE n_rows > 0
