-- The uploaded records, encoded with the clean customers' statistics.
WITH fitted AS MATERIALIZED (
    WITH subjects AS MATERIALIZED (SELECT customer_id AS id, * FROM {{clean_subscribers}})
    SELECT * FROM {{fitted_statistics}} WHERE feature NOT IN ('gender', 'senior_citizen')
), subjects AS (SELECT record_id AS id, * FROM batch_records), pieces AS (
    SELECT id, place, [(coalesce(value, fill_number) - center) / spread] AS entries, value IS NULL AS filled,
        false AS unseen
    FROM {{numeric_cells}} JOIN fitted USING (feature)
    UNION ALL
    SELECT id, place, list_transform(levels, lambda level: (level = coalesce(value, fill_text))::DOUBLE), value IS NULL,
        NOT list_contains(levels, coalesce(value, fill_text))
    FROM {{categorical_cells}} JOIN fitted USING (feature)
)
SELECT id AS record_id, flatten(list(entries ORDER BY place)) AS features,
    count(*) FILTER (filled)::INT AS n_filled, count(*) FILTER (unseen)::INT AS n_unseen
FROM pieces GROUP BY id
