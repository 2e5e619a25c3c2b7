-- The 15 terms that move the first member most across the clean customers.
WITH subjects AS MATERIALIZED (SELECT customer_id AS id, * FROM {{clean_subscribers}})
SELECT term_name, row_number() OVER (ORDER BY avg(abs(contribution)) DESC, term_name)::INT AS importance_rank, feature,
    avg(abs(contribution)) AS mean_abs_contribution, avg(contribution) AS mean_contribution
FROM {{term_contributions}} WHERE member_id = (SELECT min(member_id) FROM model_members)
GROUP BY term_id, term_name, feature QUALIFY importance_rank <= 15
