-- What the top tenths of the held-out scores reach.
WITH scores AS (
    SELECT y_true, prob, row_number() OVER (ORDER BY prob DESC) AS place, count(*) OVER () AS n FROM {{usable_holdout}}
), cutoffs AS (
    SELECT range::INT AS decile, place AS n_top, prob AS cutoff
    FROM range(1, 11) JOIN scores ON place = (range * n + 9) // 10
)
SELECT decile, n_top, cutoff,
    count(*) FILTER (prob > cutoff AND y_true = 1)
        + avg(y_true) FILTER (prob = cutoff) * (n_top - count(*) FILTER (prob > cutoff)) AS expected_churners,
    coalesce(expected_churners / n_top / nullif(avg(y_true), 0), 0) AS lift,
    coalesce(expected_churners / nullif(sum(y_true), 0), 0) AS recall_at_k
FROM cutoffs JOIN scores ON true GROUP BY decile, n_top, cutoff
