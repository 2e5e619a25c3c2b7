-- Whether the current snapshot row is complete and within all domains.
coalesce(
    customer_id IS NOT NULL AND total_charges IS NOT NULL AND churn IN ('Yes', 'No')
    AND tenure BETWEEN 0 AND 72 AND monthly_charges > 0 AND NOT isnan(monthly_charges)
    AND list_has_all((SELECT list(allowed) FROM {{allowed_values}} AS allowed), {{category_cells}}),
    false)
