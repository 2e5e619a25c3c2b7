-- The outcome on `contactable` (y_true, prob, monthly_charges) at each threshold of `cutoffs`.
WITH reach AS (
    SELECT cutoffs.*, count(prob) AS n_rows, count(*) FILTER (y_true = 1) AS n_churners,
        count(*) FILTER (prob >= threshold) AS n_contacted,
        count(*) FILTER (prob >= threshold AND y_true = 1) AS churners_contacted,
        coalesce(sum({{customer_value}}) FILTER (prob >= threshold AND y_true = 1), 0) AS value_contacted
    FROM cutoffs LEFT JOIN contactable ON true
    GROUP BY ALL
)
SELECT *,
    coalesce(n_contacted / nullif(n_rows, 0), 0) AS contact_rate,
    coalesce(churners_contacted / nullif(n_churners, 0), 0) AS capture_rate,
    coalesce(churners_contacted / nullif(n_contacted, 0), 0) AS precision_at_tau,
    50e0 * n_contacted AS total_cost, 0.3e0 * value_contacted AS revenue, revenue - total_cost AS net_profit,
    coalesce(1000 * net_profit / nullif(n_rows, 0), 0) AS profit_per_1k
FROM reach
