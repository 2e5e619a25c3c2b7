-- The three score forms' measures, and the choice among them.
WITH judged AS (SELECT *, method AS grp, 0.5e0 AS tau FROM {{scores_by_method}}), bins AS (
    SELECT method, count(*) * abs(avg(prob) - avg(y_true)) AS miss
    FROM judged GROUP BY method, len(list_filter(range(1, 10), lambda edge: prob >= edge * 0.1e0))
), forms AS (
    SELECT grp AS method, brier, pr_auc, n_scores, log_loss,
        (SELECT sum(miss) FROM bins WHERE method = grp) / n_rows AS ece,
        coalesce(grp != 'uncalibrated' AND n_scores >= 200
            AND max(pr_auc) FILTER (grp = 'uncalibrated') OVER () - pr_auc <= 0.005, false) AS eligible
    FROM {{measures}}
)
SELECT *, method = coalesce((SELECT method FROM forms WHERE eligible ORDER BY brier, method LIMIT 1), 'uncalibrated')
    AS selected
FROM forms
