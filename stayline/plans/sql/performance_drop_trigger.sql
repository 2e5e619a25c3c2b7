-- Each month's PR-AUC beside that on the clean customers, who form the group without a month.
WITH judged AS (
    SELECT batch_month AS grp, churn AS y_true, churn_probability AS prob, monthly_charges, 0.5e0 AS tau
    FROM (SELECT * EXCLUDE (id) FROM {{scored_records}} UNION ALL BY NAME SELECT * FROM {{scored_customers}})
    WHERE churn IN (0, 1)
), areas AS MATERIALIZED {{measures}}
SELECT batch_month, n_records, coalesce(month.n_rows, 0) AS n_labelled, training.pr_auc AS reference_pr_auc,
    month.pr_auc AS current_pr_auc, training.pr_auc - month.pr_auc AS pr_auc_drop,
    coalesce(pr_auc_drop > 0.05, false) AS retrain
FROM (SELECT batch_month, count(*) AS n_records FROM batch_records GROUP BY batch_month)
LEFT JOIN areas AS month ON month.grp = batch_month
LEFT JOIN areas AS training ON training.grp IS NULL
