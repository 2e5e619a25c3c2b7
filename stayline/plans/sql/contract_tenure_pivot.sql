-- Customers and churn percentage by contract and tenure bucket.
SELECT contract, row_no,
    count(churn) FILTER (bucket = '0-6m') AS n_0_6, 100 * avg(churn) FILTER (bucket = '0-6m') AS pct_0_6,
    count(churn) FILTER (bucket = '7-12m') AS n_7_12, 100 * avg(churn) FILTER (bucket = '7-12m') AS pct_7_12,
    count(churn) FILTER (bucket = '13-24m') AS n_13_24, 100 * avg(churn) FILTER (bucket = '13-24m') AS pct_13_24,
    count(churn) FILTER (bucket = '25-48m') AS n_25_48, 100 * avg(churn) FILTER (bucket = '25-48m') AS pct_25_48,
    count(churn) FILTER (bucket = '49-72m') AS n_49_72, 100 * avg(churn) FILTER (bucket = '49-72m') AS pct_49_72
FROM (VALUES ('Month-to-month', 1), ('One year', 2), ('Two year', 3)) AS contracts(contract, row_no)
LEFT JOIN (SELECT *, {{tenure_bucket}} AS bucket FROM {{clean_subscribers}}) USING (contract)
GROUP BY contract, row_no
