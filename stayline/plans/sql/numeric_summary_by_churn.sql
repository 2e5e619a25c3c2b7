-- Box-plot statistics of the numeric columns for leavers and stayers.
WITH cells AS MATERIALIZED (
    SELECT churn, unnest(['tenure', 'monthly_charges', 'total_charges']) AS column_name,
        unnest([tenure, monthly_charges, total_charges]) AS value
    FROM {{clean_subscribers}}
), quartiles AS (
    SELECT column_name, churn, quantile_cont(value, 0.25) AS q1, median(value) AS q2, quantile_cont(value, 0.75) AS q3,
        round(q1 - 1.5 * (q3 - q1), 6) AS low, round(q3 + 1.5 * (q3 - q1), 6) AS high
    FROM cells GROUP BY column_name, churn
)
SELECT column_name, churn, count(*) AS n_customers, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, q1, q2, q3, max(value) AS max_value,
    least(min(value) FILTER (value >= low), q1) AS whisker_low,
    greatest(max(value) FILTER (value <= high), q3) AS whisker_high,
    count(*) FILTER (value < low OR value > high) AS n_outliers
FROM cells JOIN quartiles USING (column_name, churn) GROUP BY column_name, churn, q1, q2, q3
