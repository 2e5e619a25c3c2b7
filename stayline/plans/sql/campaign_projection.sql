-- Each month's outlay and profit under the three strategies.
SELECT batch_month, strategy, cutoff, count(*) AS n_records,
    count(*) FILTER (churn_probability >= cutoff) AS n_targeted, 50e0 * n_targeted AS campaign_cost,
    n_targeted * 0.3e0 * 780 - campaign_cost AS projected_profit,
    coalesce(sum(churn_probability * 0.3e0 * {{customer_value}}) FILTER (churn_probability >= cutoff), 0)
        - campaign_cost AS expected_profit
FROM {{scored_records}}
JOIN (VALUES ('profit_optimal', 0.1882e0), ('budget_top30', 0.3667e0), ('budget_top20', 0.4714e0))
    AS strategies(strategy, cutoff) ON true
GROUP BY batch_month, strategy, cutoff
