-- Every term's contribution to every row of `subjects`, which are told apart by `id`.
WITH cells AS (
    SELECT id, unnest({{category_cells}} || [
        {'column_name': 'tenure', 'value': tenure::VARCHAR},
        {'column_name': 'monthly_charges', 'value': monthly_charges::VARCHAR},
        {'column_name': 'total_charges', 'value': total_charges::VARCHAR},
        {'column_name': 'tenure_bucket', 'value': tenure_bucket},
        {'column_name': 'avg_monthly_spend', 'value': avg_monthly_spend::VARCHAR},
        {'column_name': 'charge_increase_ratio', 'value': charge_increase_ratio::VARCHAR},
        {'column_name': 'num_services', 'value': num_services::VARCHAR},
        {'column_name': 'has_protection_bundle', 'value': has_protection_bundle::VARCHAR},
        {'column_name': 'is_auto_pay', 'value': is_auto_pay::VARCHAR},
        {'column_name': 'is_month_to_month', 'value': is_month_to_month::VARCHAR},
        {'column_name': 'fiber_no_support', 'value': fiber_no_support::VARCHAR}
    ], recursive := true)
    FROM {{featured}}
)
SELECT subjects.id, member_id, term_id, term_name, feature,
    CASE WHEN is_numeric THEN try_cast(value AS DOUBLE) END AS number,
    weight * (coalesce(CASE WHEN is_numeric THEN number ELSE (value = category)::DOUBLE END, fill_value) - center)
        / CASE WHEN spread = 0 THEN 1 ELSE spread END AS contribution
FROM subjects
JOIN model_terms ON true
LEFT JOIN cells ON cells.id = subjects.id AND cells.column_name = feature
