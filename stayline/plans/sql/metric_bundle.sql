-- The ten standard measures of the held-out scores.
WITH judged AS (SELECT *, 0 AS grp, 0.5e0 AS tau FROM {{usable_holdout}})
SELECT n_rows, pr_auc, roc_auc, brier, lift_at_10, recall_at_20, precision_at_tau, recall_at_tau, f1_at_tau,
    expected_profit, n_scores
FROM {{measures}}
