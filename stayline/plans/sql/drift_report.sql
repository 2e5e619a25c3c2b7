-- How many columns have drifted in each month.
WITH examined AS (
    SELECT batch_month, column_name, wasserstein AS distance, drifted FROM {{numeric_drift}}
    UNION ALL SELECT batch_month, column_name, js_distance, drifted FROM {{categorical_drift}}
)
SELECT batch_month, (SELECT count(*) FROM {{clean_subscribers}}) AS reference_rows, current_rows,
    count(distance)::INT AS n_columns, count(*) FILTER (drifted)::INT AS n_drifted,
    coalesce(list(column_name ORDER BY column_name) FILTER (drifted), []) AS drifted_columns,
    coalesce(n_drifted / nullif(n_columns, 0), 0) AS share_drifted,
    share_drifted >= 0.5 AS dataset_drift, share_drifted >= 0.3 AS retrain,
    max(distance) FILTER (column_name = 'prediction') AS prediction_distance
FROM examined JOIN (SELECT batch_month, count(*) AS current_rows FROM batch_records GROUP BY ALL) USING (batch_month)
GROUP BY batch_month, current_rows
