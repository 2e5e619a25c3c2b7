-- Held-out measures overall and per segment.
WITH memberships AS (
    SELECT *, unnest(['Overall', 'gender', 'senior_citizen', 'contract', 'internet_service', 'payment_method',
                      'tenure_bucket']) AS slice_type,
        unnest(['All Customers', gender, senior_citizen::VARCHAR, contract, internet_service, payment_method,
                {{tenure_bucket}}]) AS subgroup
    FROM {{usable_holdout}}
), judged AS (SELECT *, [slice_type, subgroup] AS grp, 0.1882e0 AS tau FROM memberships WHERE subgroup IS NOT NULL)
SELECT grp[1] AS slice_type, grp[2] AS subgroup, n_rows AS n_samples, churners AS n_positives,
    churners / n_rows AS base_rate, reached / n_rows AS selection_rate, recall_at_tau AS recall_tpr,
    coalesce((reached - caught) / nullif(stayers, 0), 0) AS false_positive_rate,
    precision_at_tau, f1_at_tau, roc_auc, pr_auc
FROM {{measures}}
