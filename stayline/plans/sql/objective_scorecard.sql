-- The eight release objectives.
WITH bundle AS {{metric_bundle}}, verdict AS {{calibration_verdict}}, parity AS {{recall_parity_gate}},
cv AS (SELECT * FROM {{cv_metric_summary}} WHERE metric = 'pr_auc'),
contactable AS {{usable_holdout}}, cutoffs(threshold) AS (VALUES (0.1882e0), (0e0)), profits AS {{campaign_outcomes}},
findings(objective, achieved, target, status) AS (
    SELECT 'roc_auc', max(roc_auc), 0.84, NULL FROM bundle
    UNION ALL SELECT 'pr_auc', max(pr_auc), 0.62, NULL FROM bundle
    UNION ALL SELECT 'lift_at_10', max(lift_at_10), 2.5, NULL FROM bundle
    UNION ALL SELECT 'recall_at_20', max(recall_at_20), 0.5, NULL FROM bundle
    UNION ALL SELECT 'beats_baseline',
        max(cv_mean) FILTER (experiment = 'boosted') - max(cv_mean) FILTER (experiment = 'logistic_raw'), NULL, NULL
        FROM cv
    UNION ALL SELECT 'calibration', max(gain), NULL, max(verdict.verdict) FROM verdict
    UNION ALL SELECT 'profit',
        max(profit_per_1k) FILTER (threshold > 0) - greatest(max(profit_per_1k) FILTER (threshold = 0), 0), NULL, NULL
        FROM profits WHERE n_rows > 0
    UNION ALL SELECT 'fairness', max(recall_gap), NULL, max(status) FROM parity
)
SELECT objective, achieved, coalesce(status, CASE
    WHEN round(achieved, 4) >= target OR (objective = 'beats_baseline' AND achieved >= 0.03)
        OR (objective = 'profit' AND achieved > 0) THEN 'passed'
    ELSE 'failed' END) AS status
FROM findings
