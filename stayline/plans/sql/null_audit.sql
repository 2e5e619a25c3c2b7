-- Missing values per uploaded file and column.
SELECT batch_id, column_name, count(*) - count(value) AS n_missing, count(*) AS n_records,
    n_missing / n_records AS missing_share, n_missing = n_records AS column_absent
FROM (
    SELECT batch_id, unnest({{category_cells}} || [
        {'column_name': 'customer_id', 'value': customer_id},
        {'column_name': 'tenure', 'value': tenure::VARCHAR},
        {'column_name': 'monthly_charges', 'value': nullif(monthly_charges, 'nan'::DOUBLE)::VARCHAR},
        {'column_name': 'total_charges', 'value': nullif(total_charges, 'nan'::DOUBLE)::VARCHAR}
    ], recursive := true)
    FROM batch_records
)
GROUP BY batch_id, column_name HAVING n_missing > 0
