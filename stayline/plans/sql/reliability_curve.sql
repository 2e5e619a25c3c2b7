-- Mean score and churn rate per method and bin; a bin holds its upper edge.
SELECT method, len(list_filter(range(1, 10), lambda edge: prob > edge * 0.1e0))::INT AS bin_no,
    count(*) AS n_rows, avg(prob) AS mean_prob, avg(y_true) AS churn_rate
FROM {{scores_by_method}} GROUP BY ALL
