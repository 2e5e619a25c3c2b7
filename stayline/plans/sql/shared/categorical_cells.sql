-- The 21 categorical features of every row of `subjects`, numbered by `place`.
SELECT id, place, cell.column_name AS feature, cell.value
FROM (
    SELECT id, unnest(range(6, 27)) AS place, unnest({{category_cells}} || [
        {'column_name': 'tenure_bucket', 'value': tenure_bucket},
        {'column_name': 'has_protection_bundle', 'value': has_protection_bundle::VARCHAR},
        {'column_name': 'is_auto_pay', 'value': is_auto_pay::VARCHAR},
        {'column_name': 'is_month_to_month', 'value': is_month_to_month::VARCHAR},
        {'column_name': 'fiber_no_support', 'value': fiber_no_support::VARCHAR}
    ]) AS cell
    FROM {{featured}}
)
