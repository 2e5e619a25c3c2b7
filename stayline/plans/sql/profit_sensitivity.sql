-- The best threshold under nine pairs of success rate and offer cost.
WITH contactable AS {{threshold_scores}}, cutoffs AS {{threshold_grid}}, scenarios AS (
    SELECT range::INT AS success_percent, unnest([40, 50, 60]) AS offer_cost FROM range(20, 41, 10)
), outcomes AS (
    SELECT success_percent, offer_cost, threshold, contact_rate, capture_rate, n_rows,
        success_percent / 100 * value_contacted - offer_cost * n_contacted AS net_profit
    FROM {{campaign_outcomes}} JOIN scenarios ON true
)
SELECT * EXCLUDE (n_rows), coalesce(1000 * net_profit / nullif(n_rows, 0), 0) AS profit_per_1k
FROM outcomes
QUALIFY row_number() OVER (PARTITION BY success_percent, offer_cost ORDER BY round(net_profit, 2) DESC, threshold) = 1
