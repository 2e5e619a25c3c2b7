-- The campaign's outcome at each threshold of the grid.
WITH contactable AS {{threshold_scores}}, cutoffs AS {{threshold_grid}}
SELECT grid_no, threshold, n_contacted, contact_rate, churners_contacted, capture_rate,
    total_cost, revenue, net_profit, profit_per_1k
FROM {{campaign_outcomes}}
