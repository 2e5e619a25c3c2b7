-- Distances of the categories and the label from training, per month.
WITH levels_now AS (
    SELECT batch_month AS grp, unnest({{category_cells}}
        || [{'column_name': 'churn', 'value': CASE WHEN churn IN (0, 1) THEN churn::VARCHAR END}], recursive := true)
    FROM batch_records
), levels_before AS (
    SELECT unnest({{category_cells}} || [{'column_name': 'churn', 'value': churn::VARCHAR}], recursive := true)
    FROM {{clean_subscribers}}
)
SELECT grp AS batch_month, * EXCLUDE (grp) FROM {{level_distances}}
