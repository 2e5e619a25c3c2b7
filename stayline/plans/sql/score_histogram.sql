-- Scores per method and bin; a bin holds its lower edge.
WITH scores AS (
    SELECT method, len(list_filter(range(1, 10), lambda edge: prob >= edge * 0.1e0)) AS bin_no, prob
    FROM (
        SELECT unnest(['uncalibrated', 'sigmoid', 'isotonic']) AS method,
            unnest([prob_uncal, prob_sigmoid, prob_isotonic]) AS prob
        FROM oof_scores
    )
    WHERE prob BETWEEN 0 AND 1
), bins AS (SELECT unnest(['uncalibrated', 'sigmoid', 'isotonic']) AS method, range AS bin_no FROM range(10))
SELECT method, bin_no::INT AS bin_no, count(prob) AS n_rows,
    coalesce(10 * count(prob) / nullif(sum(count(prob)) OVER (PARTITION BY method), 0), 0) AS density
FROM bins LEFT JOIN scores USING (method, bin_no) GROUP BY method, bin_no
