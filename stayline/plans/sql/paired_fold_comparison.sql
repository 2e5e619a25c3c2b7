-- Each stored experiment against the logistic model, fold by fold.
WITH judged AS (SELECT *, {'experiment': experiment, 'fold': fold} AS grp, 0.5e0 AS tau FROM {{usable_experiments}}),
areas AS (SELECT grp.experiment, grp.fold, pr_auc FROM {{measures}} WHERE pr_auc IS NOT NULL)
SELECT other.experiment AS challenger, count(*)::INT AS n_folds,
    avg(base.pr_auc) AS baseline_mean, avg(other.pr_auc) AS challenger_mean,
    avg(other.pr_auc - base.pr_auc) AS mean_diff, stddev_pop(other.pr_auc - base.pr_auc) AS std_diff,
    CASE WHEN mean_diff >= std_diff AND mean_diff >= 0.01 THEN other.experiment ELSE 'logistic' END AS champion
FROM areas AS base JOIN areas AS other USING (fold)
WHERE base.experiment = 'logistic' AND other.experiment != 'logistic' GROUP BY other.experiment
