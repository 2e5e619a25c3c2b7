-- The population stability index on the training deciles, per month.
WITH now AS (
    SELECT batch_month, unnest(['tenure', 'monthly_charges', 'total_charges']) AS column_name,
        unnest([tenure, monthly_charges, total_charges]) AS value
    FROM batch_records
), before AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY value) AS place,
        count(*) OVER (PARTITION BY column_name) AS n
    FROM (
        SELECT unnest(['tenure', 'monthly_charges', 'total_charges']) AS column_name,
            unnest([tenure, monthly_charges, total_charges]) AS value
        FROM {{clean_subscribers}}
    )
), edges AS (
    SELECT column_name, value AS high FROM before JOIN range(1, 10) ON place = (range * n + 9) // 10
    UNION SELECT column_name, 'inf'::DOUBLE FROM now
), bins AS (
    SELECT column_name, low, high, avg((value > low AND value <= high)::INT) AS r
    FROM (SELECT *, lag(high, 1, '-inf'::DOUBLE) OVER (PARTITION BY column_name ORDER BY high) AS low FROM edges)
    LEFT JOIN before USING (column_name) GROUP BY ALL
), shares AS (
    SELECT batch_month, column_name, r, count(*) FILTER (isfinite(value)) AS n_current,
        avg((value > low AND value <= high)::INT) FILTER (isfinite(value)) AS c
    FROM now JOIN bins USING (column_name) GROUP BY batch_month, column_name, high, r
)
SELECT batch_month, column_name, n_current, count(*)::INT AS n_bins,
    sum((greatest(c, 1e-4) - greatest(r, 1e-4)) * ln(greatest(c, 1e-4) / greatest(r, 1e-4)))
        FILTER (c + r IS NOT NULL) AS psi
FROM shares GROUP BY batch_month, column_name, n_current
