-- Preprocessing statistics of the uploaded records. A row of nulls lists the features even if there are no records.
WITH subjects AS (SELECT record_id AS id, * FROM batch_records), every_feature AS (
    WITH subjects AS (SELECT * FROM (SELECT 0 AS id) LEFT JOIN batch_records ON false)
    SELECT feature FROM {{fitted_statistics}}
)
SELECT feature, coalesce(n_missing, 0) AS n_missing, fill_number, center, spread, fill_text, len(levels) AS n_levels
FROM every_feature LEFT JOIN {{fitted_statistics}} USING (feature)
