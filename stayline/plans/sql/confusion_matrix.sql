-- The four cells of the held-out confusion matrix.
SELECT cells.y_true, predicted, error_type, count(prob) AS n_rows,
    coalesce(count(prob) / nullif(sum(count(prob)) OVER (), 0), 0) AS share,
    avg(prob) AS mean_prob, avg(tenure) AS mean_tenure,
    avg(monthly_charges) FILTER (isfinite(monthly_charges)) AS mean_monthly_charges
FROM (VALUES (0, 0, 'Correct'), (0, 1, 'False Positive'), (1, 0, 'False Negative'), (1, 1, 'Correct'))
    AS cells(y_true, predicted, error_type)
LEFT JOIN {{usable_holdout}} AS scores ON scores.y_true = cells.y_true AND (prob >= 0.1882)::INT = predicted
GROUP BY cells.y_true, predicted, error_type
