-- Held-out recall of both groups of each protected attribute. The row of nulls keeps empty groups in view.
WITH decided AS (SELECT *, 0 AS grp FROM {{usable_holdout}} UNION ALL BY NAME SELECT 0 AS grp), pairs AS (
    SELECT attribute_name, arg_min(churners, subgroup) AS churners_a, arg_max(churners, subgroup) AS churners_b,
        arg_min(recall_at_tau, subgroup) AS recall_a, arg_max(recall_at_tau, subgroup) AS recall_b,
        max(recall_gap) AS recall_gap, max(recall_gap) <= 0.05 AS passed
    FROM {{protected_group_rates}} GROUP BY attribute_name
)
SELECT *, CASE WHEN bool_and(passed) OVER () THEN 'passed'
               WHEN bool_or(passed AND attribute_name = 'gender') OVER () THEN 'gender_only' ELSE 'failed' END AS status
FROM pairs
