-- Weights that balance the classes of the clean customers.
SELECT customer_id, churn,
    count(*) OVER () / (count(DISTINCT churn) OVER () * count(*) OVER (PARTITION BY churn)) AS weight,
    CASE WHEN churn = 1 THEN sum(1 - churn) OVER () / sum(churn) OVER () ELSE 1 END AS boost_weight
FROM {{clean_subscribers}}
