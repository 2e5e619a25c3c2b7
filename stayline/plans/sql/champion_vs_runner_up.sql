-- Both models' measures on the rows that both have scored.
WITH judged AS (
    SELECT y_true, monthly_charges, 0.1882e0 AS tau,
        unnest(['champion', 'runner_up']) AS grp, unnest([prob, prob_runner_up]) AS prob
    FROM {{usable_holdout}} WHERE prob_runner_up BETWEEN 0 AND 1
)
SELECT grp AS model_name, n_rows, roc_auc, pr_auc, brier, lift_at_10, recall_at_20,
    precision_at_tau, recall_at_tau, f1_at_tau, profit_per_1k
FROM {{measures}}
