-- Distance of each day's accepted customers from training, per category.
WITH levels_now AS MATERIALIZED (
    SELECT sent_at::DATE AS grp, unnest({{category_cells}}, recursive := true)
    FROM {{accepted_request_records}} WHERE sent_at IS NOT NULL
), levels_before AS (SELECT unnest({{category_cells}}, recursive := true) FROM {{clean_subscribers}})
SELECT grp AS request_day, column_name, n_current AS n_records, js_distance, drifted FROM {{level_distances}}
