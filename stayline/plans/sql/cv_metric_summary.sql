-- Mean, deviation and pooled value of every measure per stored experiment.
WITH judged AS (
    SELECT y_true, prob, monthly_charges, 0.5e0 AS tau, {'experiment': experiment, 'fold': unnest([fold, NULL])} AS grp
    FROM {{usable_experiments}}
), found AS (
    SELECT grp.experiment, grp.fold,
        unnest(['pr_auc', 'roc_auc', 'brier', 'lift_at_10', 'recall_at_20', 'precision_at_tau', 'recall_at_tau',
                'f1_at_tau', 'expected_profit', 'n_scores']) AS metric,
        unnest([pr_auc, roc_auc, brier, lift_at_10, recall_at_20, precision_at_tau, recall_at_tau,
                f1_at_tau, expected_profit, n_scores]) AS value
    FROM {{measures}}
)
SELECT experiment, metric, count(value) FILTER (fold IS NOT NULL)::INT AS n_folds,
    avg(value) FILTER (fold IS NOT NULL) AS cv_mean, stddev_pop(value) FILTER (fold IS NOT NULL) AS cv_std,
    max(value) FILTER (fold IS NULL) AS pooled
FROM found GROUP BY experiment, metric
