-- One curve point per distinct held-out score.
SELECT DISTINCT dense_rank() OVER from_top AS point_no, prob AS threshold,
    (sum(y_true) OVER from_top)::BIGINT AS true_positives, (sum(1 - y_true) OVER from_top)::BIGINT AS false_positives,
    coalesce(true_positives / nullif(sum(y_true) OVER (), 0), 0) AS tpr,
    coalesce(false_positives / nullif(sum(1 - y_true) OVER (), 0), 0) AS fpr,
    true_positives / (true_positives + false_positives) AS precision_at_tau
FROM {{usable_holdout}} WINDOW from_top AS (ORDER BY prob DESC)
