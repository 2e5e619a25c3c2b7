-- Churn rate and shares of every category of the clean customers.
SELECT column_name, value AS category, count(*) AS n_customers, sum(churn)::BIGINT AS n_churners,
    avg(churn) AS churn_rate, count(*) / sum(count(*)) OVER whole AS customer_share,
    coalesce(sum(churn) / nullif(sum(sum(churn)) OVER whole, 0), 0) AS churner_share
FROM (SELECT churn, unnest({{category_cells}}, recursive := true) FROM {{clean_subscribers}})
GROUP BY column_name, value WINDOW whole AS (PARTITION BY column_name)
