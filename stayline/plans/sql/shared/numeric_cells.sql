-- The six numeric features of every row of `subjects`, numbered by `place`.
SELECT id, unnest(range(6)) AS place,
    unnest(['tenure', 'monthly_charges', 'total_charges', 'avg_monthly_spend', 'charge_increase_ratio', 'num_services'])
        AS feature,
    unnest([tenure, monthly_charges, total_charges, avg_monthly_spend, charge_increase_ratio, num_services]) AS value
FROM {{featured}}
