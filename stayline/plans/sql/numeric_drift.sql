-- Distances of the numeric columns and the prediction from training, per month.
WITH now AS MATERIALIZED (
    SELECT batch_month AS grp, unnest(['tenure', 'monthly_charges', 'total_charges', 'prediction']) AS column_name,
        unnest([tenure, monthly_charges, total_charges, probability]) AS value
    FROM {{scored_records}}
), before AS MATERIALIZED (
    SELECT unnest(['tenure', 'monthly_charges', 'total_charges', 'prediction']) AS column_name,
        unnest([tenure, monthly_charges, total_charges, probability]) AS value
    FROM {{scored_customers}}
)
SELECT grp AS batch_month, * EXCLUDE (grp) FROM {{distribution_distances}}
