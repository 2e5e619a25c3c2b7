-- All measures per `grp` of `judged` (grp, y_true, prob, monthly_charges, tau), from each row's rank.
WITH ranked AS (
    SELECT *, prob >= tau AS contacted,
        count(*) OVER (PARTITION BY grp) AS n,
        count(*) OVER (PARTITION BY grp, prob) AS tied,
        rank() OVER from_top - 1 AS above,
        avg(y_true) OVER from_top AS precision_here
    FROM judged
    WINDOW from_top AS (PARTITION BY grp ORDER BY prob DESC)
), sums AS (
    SELECT grp, count(*) AS n_rows, sum(y_true)::BIGINT AS churners, n_rows - churners AS stayers,
        count(*) FILTER (contacted) AS reached, count(*) FILTER (contacted AND y_true = 1) AS caught,
        coalesce(sum({{customer_value}}) FILTER (contacted AND y_true = 1), 0) AS value_caught,
        avg(precision_here) FILTER (y_true = 1) AS mean_precision,
        sum(y_true * (n - above - (tied - 1) / 2)) AS rank_sum,
        sum(y_true * least(1, greatest(0, ((n + 9) // 10 - above) / tied))) AS top_10,
        sum(y_true * least(1, greatest(0, ((n + 4) // 5 - above) / tied))) AS top_20,
        avg((prob - y_true) ^ 2) AS brier,
        avg(-ln(greatest(CASE WHEN y_true = 1 THEN prob ELSE 1 - prob END, 2 ^ -52))) AS log_loss,
        count(DISTINCT prob) AS n_scores
    FROM ranked GROUP BY grp
)
SELECT *,
    CASE WHEN stayers > 0 THEN mean_precision END AS pr_auc,
    (rank_sum - churners * (churners + 1) / 2) / nullif(churners * stayers, 0) AS roc_auc,
    coalesce(top_10 / ((n_rows + 9) // 10) / nullif(churners / n_rows, 0), 0) AS lift_at_10,
    coalesce(top_20 / nullif(churners, 0), 0) AS recall_at_20,
    coalesce(caught / nullif(reached, 0), 0) AS precision_at_tau,
    coalesce(caught / nullif(churners, 0), 0) AS recall_at_tau,
    coalesce(2 * precision_at_tau * recall_at_tau / nullif(precision_at_tau + recall_at_tau, 0), 0) AS f1_at_tau,
    caught * 0.3e0 * 780 - reached * 50 AS expected_profit,
    1000 * (0.3e0 * value_caught - reached * 50) / n_rows AS profit_per_1k
FROM sums
