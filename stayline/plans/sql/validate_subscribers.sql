-- How many snapshot rows break each rule.
WITH cells AS (
    SELECT unnest({{category_cells}} || [{'column_name': 'churn', 'value': churn}], recursive := true) FROM subscribers
), allowed AS (
    SELECT *, true AS known FROM (SELECT * FROM {{allowed_values}} UNION ALL VALUES ('churn', 'Yes'), ('churn', 'No'))
), checked AS (
    SELECT column_name, count(*) FILTER (present AND value IS NULL) AS nulls,
        count(value) FILTER (known IS NULL) AS strays
    FROM (SELECT DISTINCT column_name FROM allowed)
    LEFT JOIN (SELECT *, true AS present FROM cells) USING (column_name)
    LEFT JOIN allowed USING (column_name, value)
    GROUP BY column_name
), counts(column_name, rule_name, n_bad) AS (
    SELECT column_name, 'not_null', nulls FROM checked
    UNION ALL SELECT column_name, 'allowed', strays FROM checked
    UNION ALL SELECT 'customer_id', 'not_null', count(*) FROM subscribers WHERE customer_id IS NULL
    UNION ALL SELECT 'tenure', 'not_null', count(*) FROM subscribers WHERE tenure IS NULL
    UNION ALL SELECT 'total_charges', 'not_null', count(*) FROM subscribers WHERE total_charges IS NULL
    UNION ALL SELECT 'monthly_charges', 'not_null', count(*) FROM subscribers WHERE isnan(monthly_charges) IS NOT false
    UNION ALL SELECT 'tenure', 'range', count(*) FROM subscribers WHERE tenure < 0 OR tenure > 72
    UNION ALL SELECT 'monthly_charges', 'range', count(*) FROM subscribers WHERE monthly_charges <= 0
    UNION ALL SELECT 'customer_id', 'unique', coalesce(sum(n_rows), 0) FROM {{duplicate_customer_ids}}
    UNION ALL SELECT '*', 'min_rows', (count(*) < 5000)::INT FROM subscribers
    UNION ALL SELECT 'total_charges', 'covers_month', count(*) FROM subscribers
        WHERE tenure >= 1 AND total_charges IS NOT NULL AND NOT isnan(monthly_charges)
            AND {{total_as_number}} < monthly_charges
)
SELECT column_name, rule_name, CASE WHEN rule_name = 'covers_month' THEN 'warn' ELSE 'error' END AS severity,
    n_bad::BIGINT AS n_bad, (SELECT count(*) FROM subscribers) AS n_rows, n_bad = 0 AS passed,
    bool_and(n_bad = 0 OR rule_name = 'covers_month') OVER () AS table_ok
FROM counts
