-- Each uploaded record's violations of the scoring rules.
WITH checks(record_id, column_name, sound) AS (
    SELECT record_id, cells.column_name, CASE WHEN cells.value IS NOT NULL THEN allowed.value IS NOT NULL END
    FROM (SELECT record_id, unnest({{category_cells}}, recursive := true) FROM batch_records) AS cells
    LEFT JOIN {{allowed_values}} AS allowed ON allowed.column_name = cells.column_name AND allowed.value = cells.value
    UNION ALL
    SELECT record_id, unnest(['tenure', 'monthly_charges', 'total_charges']), unnest([
        tenure BETWEEN 0 AND 100,
        isfinite(monthly_charges) AND monthly_charges >= 0,
        isfinite(total_charges) AND total_charges >= 0])
    FROM batch_records
), faults AS (
    SELECT record_id,
        list_sort(list(column_name || CASE WHEN sound IS NULL THEN ':missing' ELSE ':invalid' END)) AS found
    FROM checks WHERE sound IS NOT true GROUP BY record_id
)
SELECT record_id, coalesce(customer_id, 'UNKNOWN') AS customer_id, found IS NULL AS accepted,
    coalesce(found, []) AS violations
FROM batch_records LEFT JOIN faults USING (record_id)
