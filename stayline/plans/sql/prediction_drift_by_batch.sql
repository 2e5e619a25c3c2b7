-- Distances of predictions and outcomes from training, per uploaded file.
WITH records AS MATERIALIZED {{scored_records}}, customers AS MATERIALIZED {{scored_customers}},
now AS (SELECT batch_id AS grp, 'prediction' AS column_name, probability AS value FROM records),
before AS (SELECT 'prediction' AS column_name, probability AS value FROM customers),
levels_now AS (
    SELECT batch_id AS grp, 'churn' AS column_name, CASE WHEN churn IN (0, 1) THEN churn END AS value FROM records
), levels_before AS (SELECT 'churn' AS column_name, churn AS value FROM customers)
SELECT grp AS batch_id, n_records, mean_probability,
    wasserstein AS prediction_distance, predictions.drifted AS prediction_drifted,
    outcomes.n_current AS n_labelled, js_distance AS target_distance, outcomes.drifted AS target_drifted
FROM (SELECT grp, count(*) AS n_records, avg(value) AS mean_probability FROM now GROUP BY grp)
JOIN {{distribution_distances}} AS predictions USING (grp)
JOIN {{level_distances}} AS outcomes USING (grp)
