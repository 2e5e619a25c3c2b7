-- Each month's promised and realised profit under nine cost assumptions, and the best threshold in hindsight.
WITH latest AS (
    SELECT batch_month, churn, churn_probability AS prob, {{customer_value}} AS worth
    FROM {{scored_records}} WHERE customer_id != 'UNKNOWN'
    QUALIFY row_number() OVER (PARTITION BY batch_month, customer_id ORDER BY received_at DESC, record_id DESC) = 1
), outcomes AS (
    SELECT batch_month, success_percent, offer_cost, chosen.threshold, grid.threshold AS cutoff,
        count(*) AS n_customers,
        count(*) FILTER (prob >= grid.threshold) AS n_contacted,
        count(*) FILTER (prob >= grid.threshold AND churn = 1) AS churners_contacted,
        sum(if(prob >= grid.threshold, prob * success_percent / 100 * worth - offer_cost, 0)) AS expected_profit,
        sum(if(prob >= grid.threshold, churn * success_percent / 100 * worth - offer_cost, 0)) AS realised_profit,
        sum(churn * success_percent / 100 * worth - offer_cost) AS contact_all_profit
    FROM latest JOIN {{profit_sensitivity}} AS chosen ON true JOIN {{threshold_grid}} AS grid ON true
    WHERE churn IN (0, 1)
    GROUP BY ALL
), best AS (
    SELECT batch_month, success_percent, offer_cost, cutoff AS best_threshold, realised_profit AS best_profit
    FROM outcomes
    QUALIFY row_number() OVER (
        PARTITION BY batch_month, success_percent, offer_cost ORDER BY round(realised_profit, 2) DESC, cutoff) = 1
)
SELECT * EXCLUDE (cutoff) FROM outcomes JOIN best USING (batch_month, success_percent, offer_cost)
WHERE cutoff = threshold
